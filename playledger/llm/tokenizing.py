"""Tokenize text with a ``tokenizers`` JSON file, caching the token ids of common words on each worker.

A byte-level tokenizer never merges a non-whitespace character with the whitespace after it, or a letter with the
punctuation after it. Texts are pre-split at these boundaries, the library encodes only the uncached pieces, and the ids
are assembled with array lookups. The result is identical to encoding the whole text, which is the fallback for all
other tokenizer types.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playledger.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    chunk_ranges,
    release_memory,
    to_binary,
)
from playledger.operators.ragged import gather_indices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = "<u4"

_CACHE_BYTES = 2**22
_BYTES_PER_CALL = 2**16
_PIECES_PER_RUN = 64


def _supports_presplitting(definition: dict) -> bool:
    """Check that the tokenizer uses only standard byte-level splitting and that tokens map exactly to input bytes."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return False
    if definition["normalizer"] or any(
        map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"])
    ):
        return False
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[^!-~]|[.,]", token["content"])
        ):
            return False
    return "merges" in model and all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to pre-split the texts.

    Splits fall between texts, before a space or newline that follows a visible character, and before a period or comma
    that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_offsets] = (data[punct_offsets - 1] | 0x20) - np.uint8(
        ord("a")
    ) < 26
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder built from a tokenizer's JSON ``definition``. Does not add the tokenizer's special tokens."""

    def __init__(self, definition: str):
        # A Spark task has one core, so stop the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _supports_presplitting(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def _trim(self) -> None:
        """Trim the cache to its size limit, keeping the earliest pieces, which tend to be the most frequent."""
        count = np.searchsorted(from_binary(self._pieces)[1], _CACHE_BYTES, "right") - 1
        self._pieces, self._bounds = self._pieces[:count], self._bounds[: count + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _library_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for rows in chunk_ranges(texts, _BYTES_PER_CALL):
            strings = texts[rows].cast(pa.string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache the new tail of ``pieces``, batching adjacent ones that have a split boundary between them."""
        data, offsets = from_binary(pieces[len(self._pieces) :])
        if self._cuts:
            is_run_boundary = ~np.isin(
                offsets, _piece_offsets(data, offsets[:0]), assume_unique=True
            )
            is_run_boundary[::_PIECES_PER_RUN] = True
            ids = np.concatenate(
                [
                    self._ids,
                    *self._library_ids(to_binary(data, offsets[is_run_boundary])),
                ]
            )
            ends = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids[len(self._ids) :]]),
                offsets[1:],
            )
        else:
            ids_per_piece = list(self._library_ids(to_binary(data, offsets)))
            ids = np.concatenate([self._ids, *ids_per_piece])
            ends = lengths_to_offsets(list(map(len, ids_per_piece)))[1:]
        self._pieces, self._ids, self._bounds = (
            pieces,
            ids,
            np.append(self._bounds, len(self._ids) + ends),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text.

        Texts must be valid UTF-8. Nulls are treated as empty.
        """
        self._trim()
        data, text_offsets = from_binary(texts)
        splits = (
            _piece_offsets(data, text_offsets)
            if self._cuts
            else np.unique(text_offsets)
        )
        # Use the system memory pool so that NumPy and the tokenizer can reuse the hash table's memory afterwards.
        n_cached = len(self._pieces)
        pool = pa.system_memory_pool()
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._pieces, to_binary(data, splits)], pool),
            memory_pool=pool,
        )
        self._learn(encoded.dictionary)
        indices, lengths = gather_indices(
            self._bounds, encoded.indices.to_numpy()[n_cached:]
        )
        offsets = lengths_to_offsets(lengths)[np.searchsorted(splits, text_offsets)]
        return np.insert(self._ids[indices], offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class BroadcastTokenizer:
    """A tokenizer file read on the driver and broadcast to workers. The default file is loaded from ``TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`Encoder.encode`. The encoder is cached in the worker's broadcast value and reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            release_memory()
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"].encode(texts, end_id)
