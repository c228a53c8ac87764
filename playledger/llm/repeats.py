"""Remove all duplicate substrings from a corpus using suffix arrays.

A *window* is a fixed-length byte sequence starting at any position in a text. Its *anchor* (minimizer) is the short
substring in it with the smallest hash. Equal windows have equal anchors, so the suffix array can be sharded by anchor
without losing a match. Consecutive windows usually share an anchor and are shuffled as a single *fragment* of text.

1. Count anchors. Windows whose anchor occurs only once are unique and need no sorting.
2. Extract the remaining fragments and deduplicate them, keeping an occurrence count.
3. Replace skewed anchors (too many fragments for a shard, e.g. at the edge of a common passage) with longer anchors.
4. Sort the suffixes in each shard and emit the windows that differ from their neighbours.

Each step emits unique windows rather than duplicates: a unique window has one location, however skewed the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    struct,
    when,
    xxhash64,
)

from playledger.functions.columns import with_computed_columns
from playledger.llm.arrays import (
    split_batches,
    from_binary,
    rebatch_by_key,
    chunk_ranges,
    run_offsets,
    mix64,
)
from playledger.llm.frames import (
    Batches,
    map_sorted,
    settle,
    unwrap_row,
    utf8_bytes,
    wrap_row,
)
from playledger.llm.suffix_array import repeated_windows
from playledger.operators.ragged import parent_indices, expand_ranges, flatten_lists
from playledger.operators.skew import broadcast_or_salted_join, materialize_with_size

WINDOW_BYTES = 200
SHARD_FRAGMENTS = 2_048

_ANCHOR_BYTES = 32
_MAX_RUN_LENGTH = 1_024
_MAX_WINDOW = _SCAN_BYTES = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)

# A window range is packed into one integer: the start in the high bits and the exclusive end in the low bits.
_RANGE_BITS = 32
_DOCUMENT_KEY = ["doc", "text_hash"]
_RANGES_SCHEMA = "doc long, text_hash long, windows long"
_FRAGMENTS_SCHEMA = (
    "doc long, text_hash long, copies long, anchor long, start long, text binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by combining the hashes of two possibly overlapping halves."""
    span = min(8, 1 << length.bit_length() - 1)
    hashes = mix64(
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while step := min(span, length - span):
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[step:]
        )
        span += step
    return hashes


def _window_anchors(
    data: np.ndarray, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window starts at which the anchor may change, with each new anchor's position and hash."""
    for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _SCAN_BYTES + window - 1], anchor
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, window - anchor + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = run_offsets(minima)[:-1]
        positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
        yield starts + chunk_start, positions + chunk_start, hashes[positions].view(
            np.int64
        )


class _AnchorRuns:
    """Runs of consecutive windows that share an anchor. Every text must be at least one window long.

    Each run has its text's ``row`` index, its ``start`` and ``end`` in that text, its ``anchor`` hash, and a ``recurs``
    flag that is set if the anchor repeats within the run.
    """

    def __init__(self, texts: pa.Array, window: int, anchor: int):
        self._data, self._bounds = data, offsets = from_binary(texts)
        self._window = window
        change_points, positions, hashes = map(
            np.concatenate, zip(*_window_anchors(data, window, anchor))
        )
        starts = np.union1d(change_points[run_offsets(hashes)[:-1]], offsets[:-1])
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1
        )

        # Split long runs, since periodic text keeps the same anchor throughout. Windows spanning two texts are dropped.
        chunk_index, counts = expand_ranges(
            np.zeros_like(starts), np.maximum(0, -((starts - ends) // _MAX_RUN_LENGTH))
        )
        starts = np.repeat(starts, counts) + chunk_index * _MAX_RUN_LENGTH
        ends = np.minimum(np.repeat(ends, counts), starts + _MAX_RUN_LENGTH)
        first, last = np.searchsorted(change_points, [starts, ends - 1], "right") - 1
        self.row = np.repeat(rows, counts)
        self.anchor = hashes[first]
        self.recurs = positions[first] != positions[last]
        self.start, self.end = starts - offsets[self.row], ends - offsets[self.row]

    def fragments(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes covered by the runs at ``indices``."""
        base = self._bounds[self.row[indices]]
        spans = zip(
            (base + self.start[indices]).tolist(),
            (base + self.end[indices] + self._window - 1).tolist(),
        )
        data = self._data.data
        return pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )


def _extract_anchors(batches: Batches, window: int, anchor: int) -> Batches:
    for batch in split_batches(batches):
        runs = _AnchorRuns(batch["text"], window, anchor)
        run_columns = {
            "windows": runs.start << _RANGE_BITS | runs.end,
            "anchor": runs.anchor,
            "seen": 1 + runs.recurs,
        }
        yield pa.record_batch(
            {name: batch[name].take(runs.row) for name in _DOCUMENT_KEY} | run_columns
        )


def _unique_anchor_windows(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each document's window ranges that are ``unique`` because their anchor occurs only once."""
    runs = texts.mapInArrow(
        partial(_extract_anchors, window=window, anchor=anchor),
        f"{_RANGES_SCHEMA}, anchor long, seen long",
    )
    location_aggs = [F.min(name).alias(name) for name in [*_DOCUMENT_KEY, "windows"]]
    singletons = (
        runs.groupBy("anchor")
        .agg(F.sum("seen").alias("seen"), *location_aggs)
        .filter("seen = 1")
    )
    return (
        singletons.repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_list("windows").alias("unique"))
    )


def _extract_fragments(batches: Batches, window: int, anchor: int) -> Batches:
    for batch in split_batches(batches, max_rows=256):
        runs = _AnchorRuns(batch["text"], window, anchor)
        unique_ranges, offsets = flatten_lists(batch["unique"])
        unique_run_keys = (
            parent_indices(offsets) << _RANGE_BITS
            | unique_ranges.to_numpy() >> _RANGE_BITS
        )
        candidates = np.flatnonzero(
            ~np.isin(
                runs.row << _RANGE_BITS | runs.start,
                unique_run_keys,
                assume_unique=True,
            )
        )
        for indices in np.array_split(candidates, len(candidates) // 2**14 + 1):
            source_rows = batch.select([*_DOCUMENT_KEY, "copies", "start"]).take(
                runs.row[indices]
            )
            yield pa.record_batch(
                {name: source_rows[name] for name in [*_DOCUMENT_KEY, "copies"]}
                | {
                    "anchor": runs.anchor[indices],
                    "start": source_rows["start"].to_numpy() + runs.start[indices],
                    "text": runs.fragments(indices),
                }
            )


def _distinct_fragments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Deduplicate the fragments not yet marked ``unique`` and count their ``copies``.

    A fragment's location is only meaningful when ``copies`` is 1.
    """
    fragments = texts.mapInArrow(
        partial(_extract_fragments, window=window, anchor=anchor), _FRAGMENTS_SCHEMA
    )
    location_aggs = [F.min(name).alias(name) for name in [*_DOCUMENT_KEY, "start"]]
    return settle(
        fragments.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _shardable_fragments(
    texts: DataFrame, window: int, anchor_sizes: Iterable[int], limit: int
) -> Iterator[DataFrame]:
    """Yield fragments with at most ``limit`` per anchor, re-keying skewed anchors with longer ones.

    Once the anchor spans the whole window, all fragments that share it are identical.
    """
    for anchor in anchor_sizes:
        fragments = _distinct_fragments(texts, window, anchor)
        hot_anchors, size = materialize_with_size(
            fragments.groupBy("anchor")
            .count()
            .filter(col("count") > limit)
            .select("anchor")
        )
        if not size or anchor == window:
            yield fragments
            return
        yield broadcast_or_salted_join(fragments, hot_anchors, size, "anchor", "anti")
        texts = broadcast_or_salted_join(fragments, hot_anchors, size, "anchor", "semi")
        texts = texts.withColumn("unique", lit(None).cast("array<long>"))


def _sort_shards(batches: Batches, window: int, shard_fragments: int) -> Batches:
    for shard in rebatch_by_key(batches, "anchor", shard_fragments):
        # Skip anchors whose fragments are all duplicated, since they cannot have a unique window.
        anchors = shard["anchor"].to_numpy()
        shard = shard.filter(np.isin(anchors, anchors[shard["copies"].to_numpy() == 1]))
        if not len(shard):
            continue
        text, offsets = from_binary(shard["text"])
        positions, counts = expand_ranges(offsets[:-1], offsets[1:] - window + 1)
        is_unique = np.zeros(len(text) + 1, bool)
        is_single_copy = np.repeat(shard["copies"].to_numpy() == 1, counts)
        is_unique[positions + 1] = is_single_copy & ~repeated_windows(
            text, positions, window
        )
        starts, ends = np.flatnonzero(is_unique[1:] != is_unique[:-1]).reshape(-1, 2).T
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        windows = (starts + shift) << _RANGE_BITS | (ends + shift)
        yield shard.select(_DOCUMENT_KEY).take(rows).append_column(
            "windows", pa.array(windows)
        )


def _unique_windows(texts: DataFrame, window: int, shard_fragments: int) -> DataFrame:
    """Return each document's ranges of windows that occur exactly once in the corpus."""
    anchor_sizes = sorted(
        {
            min(_ANCHOR_BYTES, window // 2),
            max(window // 2, window - 2 * math.isqrt(window)),
            window,
        }
    )
    texts = texts.filter(F.length("text") >= window)
    by_anchor = settle(_unique_anchor_windows(texts, window, anchor_sizes[0]))
    initial_columns = {"copies": lit(1).cast("long"), "start": lit(0).cast("long")}
    candidates = texts.join(
        by_anchor.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    ).withColumns(initial_columns)
    fragments = reduce(
        DataFrame.unionByName,
        _shardable_fragments(candidates, window, anchor_sizes, shard_fragments),
    )
    sort_shards = partial(_sort_shards, window=window, shard_fragments=shard_fragments)
    by_suffix = map_sorted(fragments, "anchor", sort_shards, _RANGES_SCHEMA).select(
        *_DOCUMENT_KEY, array("windows")
    )
    unique_ranges = flatten(collect_list("unique")).alias("unique")
    return settle(by_anchor.union(by_suffix).groupBy(_DOCUMENT_KEY).agg(unique_ranges))


def _removed_spans(
    text: bytes, unique_ranges: np.ndarray, window: int, whole_characters: bool
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by windows outside ``unique_ranges``."""
    unique_starts, unique_ends = np.divmod(np.sort(unique_ranges), 1 << _RANGE_BITS)
    spans = []
    for start, stop in zip(
        [0, *unique_ends.tolist()], [*unique_starts.tolist(), len(text) - window + 1]
    ):
        if start >= stop:
            continue
        end = stop + window - 1
        while whole_characters and start and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))
    return spans


def _remove_repeated_spans(
    texts: pa.Array, unique_ranges: pa.Array, window: int, whole_characters: bool
) -> pa.StructArray:
    ranges, offsets = flatten_lists(unique_ranges)
    removed_spans, cleaned_texts = [], []
    for text, doc_ranges in zip(
        texts.to_pylist(), np.split(ranges.to_numpy(), offsets[1:-1])
    ):
        spans = _removed_spans(text, doc_ranges, window, whole_characters)
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        removed_spans.append(spans)
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    fields = [
        pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["removed", "kept"])


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    whole_characters: bool = False,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Add ``removed``, the maximal (``start``, ``end``) spans of duplicate bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is a duplicate if it is part of a ``window``-byte sequence that also occurs elsewhere in
    the input, including in the same text or at an overlapping position. Every occurrence is removed, and matches never
    cross document boundaries. ``whole_characters`` extends the spans to character boundaries so that ``kept`` is valid
    UTF-8. ``shard_fragments`` controls memory use per task and does not affect the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a separate document:
    duplicate rows match each other, and keys may be null or non-unique.
    """
    if not 2 <= window <= _MAX_WINDOW:
        raise ValueError(f"the window must be from 2 to {_MAX_WINDOW} bytes")

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, unique_ranges in batches:
            yield from (
                _remove_repeated_spans(
                    texts[chunk], unique_ranges[chunk], window, whole_characters
                )
                for chunk in chunk_ranges(texts)
            )

    wrapped = wrap_row(docs, doc=xxhash64(key_col), text_hash=xxhash64(text_col))
    text_bytes = utf8_bytes(col("row")[text_col])
    unique_windows = _unique_windows(
        wrapped.select(*_DOCUMENT_KEY, text_bytes.alias("text")),
        window,
        shard_fragments,
    )
    cleaned = wrapped.join(
        unique_windows.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    ).withColumn("cut", remove_spans(text_bytes, "unique"))
    return unwrap_row(cleaned, removed=col("cut.removed"), kept=col("cut.kept"))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the duplicate spans found by :func:`find_repeats` and drop documents that become empty.

    Texts without duplicates, including null and empty ones, are unchanged.
    """
    projected = docs.select(
        col(key_col).alias("key"),
        col(text_col).alias("text"),
        struct("*").dropFields(text_col).alias("rest"),
    )
    cleaned_text = when(col("text").isNotNull(), col("kept").cast("string"))
    should_keep = (F.size("removed") == 0) | (F.length("kept") > 0)
    cleaned = with_computed_columns(
        find_repeats(projected, window, True, "key"),
        text=cleaned_text,
        stays=should_keep,
    ).filter("stays")
    return cleaned.select(
        *[
            (col("text") if name == text_col else col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )
