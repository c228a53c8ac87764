"""Build each document's set of word shingles in a global order: rarest first, based on exact document frequencies.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Each task splits its documents
into blocks and packs a block's shingles into one row per hash bucket (``lane``). Each bucket counts its shingles and
returns those found in multiple documents. Shingles are pre-aggregated per block to avoid skew: a passage found in a
third of the corpus puts no more load on its bucket than one that occurs once per block.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playledger.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    from_binary,
    rebatch_by_key,
    run_offsets,
    value_counts,
    to_binary,
)
from playledger.llm.frames import Batches, map_sorted, total_bytes
from playledger.llm.words import Words
from playledger.workspace import get_task_count

# An entry packs a shingle hash into the high bits and a tag into the low bits. The tag is either the block-local index
# of the only document containing the shingle, or _MULTI_DOC_FLAG plus the number of documents containing it.
_TAG_BITS = 12
_MULTI_DOC_FLAG = np.uint64(1 << _TAG_BITS - 1)
_INDEX_MASK = _MULTI_DOC_FLAG - np.uint64(1)

_TEXT_BYTES_PER_BUCKET = 2**22
_MIN_BUCKETS_PER_TASK = 4

# In addition to its bucket rows, each block has a header row with its ``docs`` and, for shingles found in several of
# them, one entry per (shingle, document) pair.
_PACKED_SCHEMA = (
    "lane long, block long, entries binary, commonness binary, "
    "docs array<struct<doc_id: long, text_hash: long, n_shingles: long>>"
)
_SETS_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, node string, tokens array<long>"
)


def _pack_shingles(batches: Batches, width: int, lanes: int) -> Batches:
    blocks = split_batches(batches, max_rows=int(_INDEX_MASK))
    for block_id, batch in enumerate(blocks, TaskContext.get().partitionId() << 32):
        hashes, doc_indices, _ = Words.of(pc.ascii_lower(batch["text"])).windows(
            width, keep_short=True
        )
        postings, _ = value_counts(
            hashes >> _TAG_BITS << _TAG_BITS | doc_indices.astype(np.uint64)
        )
        offsets = run_offsets(postings >> _TAG_BITS)
        counts = np.diff(offsets)
        entries = postings[offsets[:-1]]
        entries = np.where(
            counts > 1,
            entries & ~_INDEX_MASK | _MULTI_DOC_FLAG | counts.astype(np.uint64),
            entries,
        )

        set_sizes = np.bincount(
            (postings & _INDEX_MASK).astype(np.int64), minlength=len(batch)
        )
        docs = (
            batch.select(["doc_id", "text_hash"])
            .append_column("n_shingles", pa.array(set_sizes))
            .to_struct_array()
        )
        bucket_ids = (((entries >> 32) * np.uint64(lanes)) >> 32).astype(np.int64)
        bucket_offsets = run_offsets(bucket_ids)
        payload = np.append(entries, postings[np.repeat(counts > 1, counts)])
        header = pa.ListArray.from_arrays([0, len(docs)], docs)
        yield pa.record_batch(
            {
                "lane": np.append(
                    bucket_ids[bucket_offsets[:-1]],
                    xxhash.xxh3_64_intdigest(block_id.to_bytes(8)) % lanes,
                ),
                "block": np.full(len(bucket_offsets), block_id),
                "entries": to_binary(payload, np.append(bucket_offsets, len(payload))),
                "commonness": pa.nulls(len(bucket_offsets), pa.binary()),
                "docs": pa.concat_arrays(
                    [pa.nulls(len(bucket_offsets) - 1, header.type), header]
                ),
            }
        )


def _count_shared_shingles(batches: Batches) -> Batches:
    """Keep the entries of shingles found in multiple documents and add the log2 of their document frequency."""
    for bucket in rebatch_by_key(batches, "lane"):
        yield bucket.filter(bucket["docs"].is_valid())
        rows = bucket.filter(bucket["docs"].is_null())
        entries, offsets = from_binary(rows["entries"], np.uint64)
        _, shingle_ids = np.unique(entries >> _TAG_BITS, return_inverse=True)
        doc_freqs = np.bincount(
            shingle_ids, np.where(entries & _MULTI_DOC_FLAG, entries & _INDEX_MASK, 1)
        )[shingle_ids]
        shared_indices = np.flatnonzero(doc_freqs > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        rows = rows.set_column(
            2, "entries", to_binary(entries[shared_indices], offsets)
        )
        rows = rows.set_column(
            3,
            "commonness",
            to_binary(np.log2(doc_freqs[shared_indices]).astype(np.uint8), offsets),
        )
        yield rows.filter(np.diff(offsets) > 0)


def _shared_tokens(
    header: pa.RecordBatch, bucket_rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token and document index of each shared shingle in a block.

    Tokens sort by log2 document frequency, then by hash.
    """
    entries = from_binary(bucket_rows["entries"], np.uint64)[0]
    log_freqs = from_binary(bucket_rows["commonness"])[0]
    multi_doc_entries, _ = from_binary(header["entries"], np.uint64)
    is_single_doc = entries & _MULTI_DOC_FLAG == 0
    log_freqs = np.append(
        log_freqs[is_single_doc], log_freqs[np.searchsorted(entries, multi_doc_entries)]
    )
    entries = np.append(entries[is_single_doc], multi_doc_entries)
    tokens = log_freqs.astype(np.uint64) << 64 - _TAG_BITS | entries >> _TAG_BITS
    return tokens.astype(np.int64), (entries & _INDEX_MASK).astype(np.int16)


def _assemble_sets(batches: Batches, threshold: Fraction) -> Batches:
    for block in rebatch_by_key(batches, "block"):
        header = block.filter(block["docs"].is_valid())
        bucket_rows = block.filter(block["docs"].is_null())
        docs = pa.RecordBatch.from_struct_array(header["docs"].flatten())
        tokens, doc_indices = _shared_tokens(header, bucket_rows.sort_by("lane"))
        set_sizes = docs["n_shingles"].to_numpy()
        shared_counts = np.bincount(doc_indices, minlength=len(docs))
        is_candidate = (set_sizes > 0) & (
            shared_counts * threshold.denominator >= set_sizes * threshold.numerator
        )
        tokens = tokens[is_candidate[doc_indices]]
        doc_indices = doc_indices[is_candidate[doc_indices]]
        tokens = tokens[np.lexsort((tokens, doc_indices))]
        offsets = lengths_to_offsets(shared_counts * is_candidate)

        nodes = [None] * len(docs)
        text_hashes = docs["text_hash"].to_numpy()
        for i in np.flatnonzero(is_candidate):
            salt = text_hashes[i].tobytes() if shared_counts[i] < set_sizes[i] else b""
            nodes[i] = xxhash.xxh3_128_hexdigest(
                tokens[offsets[i] : offsets[i + 1]].tobytes() + salt
            )
        docs = docs.append_column("node", pa.array(nodes, pa.string()))
        yield docs.append_column(
            "tokens", pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        )


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the shingle set and ``n_shingles`` for each row of ``docs`` (``doc_id``, ``text_hash``, ``text``).

    ``tokens`` lists the shingles shared with other documents in the global order; shingles unique to the document sort
    first and are omitted. Equal sets have the same ``node``. A document with too many unique shingles to reach
    ``threshold`` with any other document has a null node and no tokens.
    """
    buckets_by_size = math.ceil(total_bytes(docs, "text") / _TEXT_BYTES_PER_BUCKET)
    n_buckets = max(
        _MIN_BUCKETS_PER_TASK * get_task_count(docs.sparkSession), buckets_by_size
    )
    # Sort so that a retried task produces the same blocks.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text_hash")
    packed = sorted_docs.mapInArrow(
        partial(_pack_shingles, width=width, lanes=n_buckets), _PACKED_SCHEMA
    )
    counted = map_sorted(packed, "lane", _count_shared_shingles, _PACKED_SCHEMA)
    return map_sorted(
        counted, "block", partial(_assemble_sets, threshold=threshold), _SETS_SCHEMA
    )
