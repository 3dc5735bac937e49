"""Packing documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: piece lengths are placed from
longest to shortest, each into the least filled packs that still have room.
The plan depends on the histogram alone, at most one row per length, so it is
made once on the driver; pieces then find their place by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.llm.batches import record_batch
from corpuslens.llm.word_encoding import word_encoder
from corpuslens.session import materialize

BATCH_BYTES = 8 << 20


def plan_packs(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    Returns for each length an array of rows ``(first rank, first sequence,
    offset)``: pieces from that rank on go one each into consecutive sequences,
    at that offset.  Packs of one pattern are kept as one counted entry, so the
    work depends on the number of lengths, not of pieces.
    """
    packs: list[tuple[int, int, int]] = []  # filled, first sequence, count
    plan, sequences = {}, 0
    for length in sorted(histogram, reverse=True):
        left, rows, grown = histogram[length], [], []
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, first, count = heapq.heappop(packs)
                if count > left:
                    heapq.heappush(packs, (filled, first + left, count - left))
            else:
                filled, first, count = 0, sequences, left
                # as many equal pieces as fit share one new pack before another opens
                fit = capacity // length
                count = -(-left // fit)
                sequences += count
            taken = min(count, left)
            rows.append((histogram[length] - left, first, filled))
            heapq.heappush(packs, (filled + length, first, taken))
            left -= taken
        plan[length] = np.array(rows, dtype=np.int64)
    return plan


PIECE_FIELDS = [("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                ("block", pa.int32()), ("rank_in_block", pa.int64())]


def _pieces(tokenizer: str, end_id: int, capacity: int):
    """Cuts each document's ids; a piece's rank counts equal lengths before it in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        block, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            schema = pa.schema([("key", batch.schema.field(0).type), *PIECE_FIELDS])
            rows, size = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((key, start, length, piece, total, block, seen[length]))
                    seen[length] += 1
                    size += len(piece)
                if size >= BATCH_BYTES:
                    yield record_batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield record_batch(rows, schema)

    return cut


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its text plus ``end_id``; a null or empty text is
    the end id alone.  It is cut at multiples of ``capacity``, so every id lies
    in exactly one piece.  Returns one row per piece: ``key``, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence,
    where pieces lie without gaps.  Repeated rows are packed as often as they
    occur, null keys are kept, other columns are ignored, and an empty table
    gives no rows.
    """
    kind = docs.schema[key].dataType
    out = T.StructType([T.StructField("key", kind), T.StructField("start", T.LongType()),
                        T.StructField("length", T.IntegerType()), T.StructField("ids", T.BinaryType()),
                        T.StructField("doc_tokens", T.LongType()), T.StructField("block", T.IntegerType()),
                        T.StructField("rank_in_block", T.LongType())])
    pieces = materialize(
        docs.select(key, text).mapInArrow(_pieces(tokenizer, end_id, capacity), out),
        "token-pieces")

    # One row per length and block: the ranks of earlier blocks come first.
    counts = materialize(pieces.groupBy("length", "block").count(), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    place = _place(plan_packs(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "block"])
            .withColumn("place", place(F.col("length"), F.col("before") + F.col("rank_in_block")))
            .select(F.col("key").alias(key), "start", "length", "ids", "doc_tokens", "place.sequence_id", "place.offset"))


def _place(plan: dict[int, np.ndarray]):
    """A column function from length and rank to the place in the packs."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
        for value in np.unique(lengths):
            rows, here = plan[int(value)], lengths == value
            at = np.searchsorted(rows[:, 0], ranks[here], side="right") - 1
            sequence[here] = rows[at, 1] + ranks[here] - rows[at, 0]
            offset[here] = rows[at, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return place
