"""Pack documents into full training sequences with balanced compute cost.

With attention confined to each document, a piece of n tokens costs n for the dense layers plus a multiple of n squared.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from playledger.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    release_memory,
    run_offsets,
    to_binary,
)
from playledger.llm.frames import Batches, total_bytes
from playledger.llm.tokenizing import BroadcastTokenizer
from playledger.operators.skew import HotKeys
from playledger.workspace import get_task_count

SEQUENCE_TOKENS = 2_048
POOL_BYTES = 2**22

# Per layer of width d, a token costs about 24 d^2 operations, plus 2 d for each token in its document. Here d is 1024.
QUADRATIC_COST = 1 / (12 * 1_024)

_SEQUENCE_BITS = 32
_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, cost double, ids binary"


def assign_pieces(
    lengths: np.ndarray, capacity: int, quadratic_cost: float
) -> np.ndarray:
    """Return (document, start, length, sequence, offset) rows that pack all tokens into the fewest sequences possible.

    A piece too long for any sequence fills the one with the most free space, and its remainder is requeued.
    """
    num_sequences = -(-int(lengths.sum()) // capacity)
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence can move to the cost heap as soon as the current piece fits in it.
    by_cost = []
    by_free_space = [(0, 0.0, sequence) for sequence in range(num_sequences)]
    pieces = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        while by_free_space and capacity - by_free_space[0][0] >= -neg_length:
            used, cost, sequence = heapq.heappop(by_free_space)
            heapq.heappush(by_cost, (cost, used, sequence))
        if by_cost:
            cost, used, sequence = heapq.heappop(by_cost)
        else:
            used, cost, sequence = heapq.heappop(by_free_space)
        length = min(-neg_length, capacity - used)
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, document, start + length))
        pieces.append((document, start, length, sequence, used))
        heapq.heappush(
            by_free_space,
            (used + length, cost + length + quadratic_cost * length**2, sequence),
        )
    return np.array(pieces, np.int64).reshape(-1, 5)


def _split_by_pool(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in split_batches(batches):
        pool_ids = batch["pool"].to_numpy()
        yield from (
            (int(pool_ids[start]), batch[start:end])
            for start, end in pairwise(run_offsets(pool_ids))
        )


def _tokenize_in_chunks(
    pool: Batches, tokenizer: BroadcastTokenizer, end_id: int, max_tokens: int
) -> Iterator[list[tuple]]:
    """Yield chunks of per-batch (keys, token ids, lengths). A pool well over ``max_tokens`` spans several chunks."""
    chunk, num_tokens = [], 0
    for batch in pool:
        if num_tokens >= max_tokens:
            yield chunk
            chunk, num_tokens = [], 0
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        chunk.append((batch["doc_id"], ids, np.diff(offsets)))
        num_tokens += len(ids)
    yield chunk


def _pack_chunk(
    chunk: list[tuple], first_sequence_id: int, capacity: int, quadratic_cost: float
) -> pa.RecordBatch:
    keys, ids, lengths = zip(*chunk)
    keys, ids, lengths = (
        pa.concat_arrays(keys),
        np.concatenate(ids),
        np.concatenate(lengths),
    )
    pieces = assign_pieces(lengths, capacity, quadratic_cost)
    document, start, length, sequence, offset = pieces[
        np.argsort(pieces[:, 3], kind="stable")
    ].T
    piece_starts = lengths_to_offsets(lengths)[document] + start
    packed_ids = np.concatenate(
        [ids[begin:end] for begin, end in zip(piece_starts, piece_starts + length)]
    )
    return pa.record_batch(
        {
            "doc_id": keys.take(document),
            "doc_tokens": lengths[document],
            "start": start,
            "length": length,
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": length + quadratic_cost * length.astype(float) ** 2,
            "ids": to_binary(packed_ids, lengths_to_offsets(length)),
        }
    )


def _pack_pools(
    batches: Batches,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    quadratic_cost: float,
    max_tokens: int,
) -> Batches:
    for pool_id, group in groupby(_split_by_pool(batches), itemgetter(0)):
        first_sequence_id = pool_id << _SEQUENCE_BITS
        for chunk in _tokenize_in_chunks(
            map(itemgetter(1), group), tokenizer, end_id, max_tokens
        ):
            pieces = _pack_chunk(chunk, first_sequence_id, capacity, quadratic_cost)
            first_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
        release_memory()


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    quadratic_cost: float = QUADRATIC_COST,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces that fill sequences of ``capacity`` tokens.

    Returns one row per piece: the document's integer ``key`` and ``doc_tokens``, the piece's ``start`` and ``length``
    in the document, its ``sequence_id``, ``offset`` and ``cost``, and its token ``ids`` as little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_bytes``. Each pool is packed independently, with less than
    one sequence of total padding. Sequence ids are unique but not consecutive across pools.

    Null or empty text yields only ``end_id``. Every row is a document, including duplicates and rows with null keys.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token or more")
    spark = docs.sparkSession
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), make_valid_utf8(text).alias("text")
    )
    num_pools = max(
        1, math.ceil((total_bytes(texts, "text") + texts.count()) / pool_bytes)
    )
    salted = HotKeys(texts, "doc_id").split(texts)
    pack = partial(
        _pack_pools,
        tokenizer=BroadcastTokenizer(spark, tokenizer_path),
        end_id=end_id,
        capacity=capacity,
        quadratic_cost=quadratic_cost,
        max_tokens=pool_bytes,
    )
    return (
        salted.select(
            "doc_id",
            "text",
            pmod(xxhash64(*salted.columns), lit(num_pools)).alias("pool"),
        )
        .repartition(min(num_pools, get_task_count(spark)), "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack, _PIECES_SCHEMA)
        .withColumnRenamed("doc_id", key)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``ids`` padded to ``capacity``, ``cost`` and piece ``lengths`` for attention masking per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("cost").alias("cost")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )
