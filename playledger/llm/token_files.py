"""Read and write a corpus as Huffman-coded token ids, sorted by document key.

A folder contains numbered shards and ``manifest.json``, which lists the shards and the code length of each token id. A
shard is a sequence of segments, each containing whole documents. All numbers in a segment are little-endian:

    header: document count (u64), block count (u64), body size in bytes (u64), CRC-32 of the body (u32)
    body:
        per document: key (i64), key validity flag (u8) and token count (i64)
        per block: bit offset into the payload (u64)
        payload: the codes of all token ids, most significant bit first
"""

import base64
import json
import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from playledger.llm.arrays import split_batches, lengths_to_offsets, to_binary
from playledger.llm.frames import Batches, settle, total_bytes
from playledger.llm.huffman import CanonicalCode, code_lengths
from playledger.llm.task_files import (
    create_file,
    resolve_committed_folder,
    resolve_output_folder,
    open_file,
)
from playledger.llm.tokenizing import BroadcastTokenizer
from playledger.sources import files
from playledger.workspace import get_task_count

MAX_CODE_BITS = 20
BLOCK_IDS = 256

_TEXT_BYTES_PER_SHARD = 2**30
_MANIFEST = "manifest.json"
_HEADER_FORMAT = "<QQQI"
_DOCUMENT_DTYPE = np.dtype([("key", "<i8"), ("has_key", "?"), ("n_tokens", "<i8")])
_RAW_SEGMENTS_SCHEMA = "documents binary, ids binary, id_type string"


def _tokenize(batches: Batches, tokenizer: BroadcastTokenizer, end_id: int) -> Batches:
    """Yield one row per segment with its ``documents`` table and its token ``ids`` in the smallest dtype that fits."""
    for batch in split_batches(batches):
        keys, (ids, offsets) = batch["doc_id"], tokenizer.encode(batch["text"], end_id)
        columns = [
            keys.fill_null(0).to_numpy(),
            keys.is_valid().to_numpy(False),
            np.diff(offsets),
        ]
        ids = ids.astype(np.min_scalar_type(ids.max()))
        documents = np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes()
        yield pa.record_batch(
            {
                "documents": [documents],
                "ids": [ids.tobytes()],
                "id_type": [ids.dtype.str],
            }
        )


def _iter_raw_segments(batches: Batches) -> Iterator[tuple[bytes, np.ndarray]]:
    for batch in batches:
        for documents, ids, id_type in zip(*batch.columns):
            yield documents.as_py(), np.frombuffer(ids.as_buffer(), id_type.as_py())


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for _, ids in _iter_raw_segments(batches):
        updated_counts = np.bincount(ids, minlength=len(counts))
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _collect_token_counts(segments: DataFrame) -> np.ndarray:
    """Return the frequency of each token id. Collects one row per distinct id to the driver."""
    partial_counts = segments.mapInArrow(_count_ids, "id long, uses long")
    ids, frequencies = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("uses").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = frequencies
    return counts


def _encode_segment(
    documents: bytes, ids: np.ndarray, codec: CanonicalCode, block_ids: int
) -> bytes:
    payload, block_offsets = codec.encode(ids, block_ids)
    body = documents + block_offsets.astype("<u8").tobytes() + payload
    n_documents = len(documents) // _DOCUMENT_DTYPE.itemsize
    return (
        struct.pack(
            _HEADER_FORMAT, n_documents, len(block_offsets), len(body), zlib.crc32(body)
        )
        + body
    )


def _write_shard(
    batches: Batches, folder: str, lengths: np.ndarray, block_ids: int
) -> Batches:
    segments = _iter_raw_segments(batches)
    if (first_segment := next(segments, None)) is None:
        return
    name = f"shard-{TaskContext.get().partitionId():08d}.huf"
    codec = CanonicalCode(lengths)
    n_tokens = 0
    with create_file(f"{folder}/{name}") as shard:
        for documents, ids in chain([first_segment], segments):
            shard.write(_encode_segment(documents, ids, codec, block_ids))
            n_tokens += len(ids)
    yield pa.record_batch({"name": [name], "n_tokens": [n_tokens]})


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new ``folder`` in ascending integer ``key_col`` order.

    Texts are tokenized once, and the ids are staged in shared storage while they are counted to build the Huffman
    code. A null or empty text produces only ``end_id``. Each row is a separate document: null keys sort first, and rows
    with the same key are ordered by text hash. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    texts = docs.select(
        col(key_col).cast("long").alias("doc_id"),
        make_valid_utf8(text_col).alias("text"),
    )
    n_shards = max(
        get_task_count(spark),
        math.ceil(total_bytes(texts, "text") / _TEXT_BYTES_PER_SHARD),
    )
    # Salt with the source partition id so that range partitioning can split large groups of identical rows.
    segments = settle(
        texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_shards, "doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(
            partial(_tokenize, tokenizer=tokenizer, end_id=end_id), _RAW_SEGMENTS_SCHEMA
        )
    )
    lengths = code_lengths(_collect_token_counts(segments), max_code_bits)
    write_shard = partial(
        _write_shard, folder=folder, lengths=lengths, block_ids=block_ids
    )
    written_shards = segments.mapInArrow(
        write_shard, "name string, n_tokens long"
    ).collect()
    manifest = {
        "block_ids": block_ids,
        "code_lengths": base64.b64encode(lengths).decode(),
        "shards": sorted(written_shards),
    }
    files.write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest))
    files.mark_complete(spark, folder)


def _read_shard(
    uri: str, start: int, end: int, codec: CanonicalCode, block_ids: int
) -> Batches:
    with open_file(uri) as shard:
        while start < end:
            header = shard.read(struct.calcsize(_HEADER_FORMAT))
            if len(header) < struct.calcsize(_HEADER_FORMAT):
                raise ValueError(f"{uri} is cut off")
            n_documents, n_blocks, body_size, checksum = struct.unpack(
                _HEADER_FORMAT, header
            )
            body = shard.read(min(body_size, shard.size()))
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{uri} is damaged")
            documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
            block_offsets = np.frombuffer(body, "<u8", n_blocks, documents.nbytes)
            ids = codec.decode(
                body[documents.nbytes + block_offsets.nbytes :],
                block_offsets,
                block_ids,
            ).ravel()
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["key"].copy(), mask=~documents["has_key"]
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids, offsets),
                }
            )
            start += offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids`` (little-endian u32).

    Raises an error if the folder is uncommitted or a shard is corrupt or truncated.
    """
    folder = resolve_committed_folder(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}"))
    lengths = np.frombuffer(base64.b64decode(manifest["code_lengths"]), np.uint8)
    block_ids = manifest["block_ids"]
    names = [name for name, _ in manifest["shards"]]
    offsets = lengths_to_offsets([n_tokens for _, n_tokens in manifest["shards"]])

    def read_shards(batches: Batches) -> Batches:
        codec = CanonicalCode(lengths)
        for index in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            yield from _read_shard(
                f"{folder}/{names[index]}",
                offsets[index],
                offsets[index + 1],
                codec,
                block_ids,
            )

    shards = spark.range(len(names), numPartitions=max(1, len(names)))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
