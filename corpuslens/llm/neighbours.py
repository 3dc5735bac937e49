"""Nearest neighbours by adaptive dimension scan over an inverted-file index.

Vectors are grouped into lists around centres.  A query scans the lists nearest
to it.  All vectors are rotated at random, so that any leading dimensions are a
fair sample of the whole distance: they are read in column blocks, and after each
block a hypothesis test drops the candidates whose partial distance makes a place
among the nearest unlikely.  The few that remain are measured exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import materialize

SAMPLE = 20_000       # vectors that the centres are fitted on
MOST_LISTS = 1024
BLOCK = 4096          # vectors of a list that one task scans
COLUMNS = 16          # dimensions read between two tests
DOUBT = 2.1           # a candidate is dropped when its distance is too large by so many deviations
QUERIES_AT_ONCE = 128


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of vectors (k-means)."""
    random = np.random.default_rng(7)
    centres = vectors[random.choice(len(vectors), lists, replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(vectors, centres, 1)[:, 0]
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each vector's nearest centres, nearest first."""
    found = []
    for at in range(0, len(vectors), 4096):
        distance = (centres ** 2).sum(axis=1) - 2 * vectors[at:at + 4096] @ centres.T
        if count < len(centres):
            best = np.argpartition(distance, count - 1, axis=1)[:, :count]
            found.append(np.take_along_axis(best, np.argsort(np.take_along_axis(distance, best, 1), axis=1), 1))
        else:
            found.append(np.argsort(distance, axis=1))
    return np.concatenate(found) if found else np.empty((0, count), int)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _to_lists(centres: np.ndarray, probes: int) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lists = _nearest(_matrix(batch.column(1)), centres, probes)
                rows = np.repeat(np.arange(len(batch)), lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.ravel().astype(np.int32)), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))],
                    names=["list", "id", "vector"])

    return assign


def scan(queries: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, its nearest vectors' row numbers and squared distances, unordered.

    ``count`` of them, and any that tie with the last.
    """
    dimensions = vectors.shape[1]
    rotation = _rotation(dimensions)
    turned, asked = vectors @ rotation, queries @ rotation
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        asking = asked[first:first + QUERIES_AT_ONCE]
        # a first few candidates, measured in full, set each query's limit
        some = min(len(vectors), 8 * count)
        known = ((asking[:, None, :] - turned[None, :some]) ** 2).sum(axis=2)
        limit = np.partition(known, min(count, some) - 1, axis=1)[:, min(count, some) - 1] if some >= count else np.full(len(asking), np.inf)
        partial, query, candidate = None, None, None
        for start in range(0, dimensions, COLUMNS):
            block = slice(start, start + COLUMNS)
            if partial is None:
                a, b = asking[:, block], turned[:, block]
                partial = ((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T).ravel()
                query, candidate = np.divmod(np.arange(len(partial)), len(vectors))
            else:
                partial = partial + ((asking[query, block] - turned[candidate, block]) ** 2).sum(axis=1)
            read = min(start + COLUMNS, dimensions)
            # the test allows for what a random part of the dimensions may show too much
            slack = (1 + DOUBT / np.sqrt(read)) ** 2 if read < dimensions else 1 + 1e-9
            left = partial * (dimensions / read) <= limit[query] * slack + 1e-12
            partial, query, candidate = partial[left], query[left], candidate[left]
        for number in range(len(asking)):
            rows = candidate[query == number]
            exact = ((queries[first + number] - vectors[rows]) ** 2).sum(axis=1)
            if len(rows) > count:
                near = exact <= np.partition(exact, count - 1)[count - 1]
                rows, exact = rows[near], exact[near]
            yield rows, exact


def _search(count: int) -> Callable:
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked, found, scores = points["id"].to_numpy(), queries["id"].to_numpy(), [], []
        if len(points) and len(queries):
            for query, (rows, squares) in zip(asked, scan(_matrix(queries["vector"]), _matrix(points["vector"]), count)):
                order = np.lexsort((ids[rows], squares))[:count]
                found.append((np.full(len(order), query), ids[rows[order]]))
                scores.append(np.sqrt(squares[order]))
        query, near = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return pa.table({"query": query, "near": near, "score": np.concatenate(scores) if scores else np.empty(0)})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", count: int = 10,
                       probed_share: float = 0.2, least_probes: int = 16) -> DataFrame:
    """The ``count`` nearest other vectors of every row for which the SQL condition ``is_query`` holds.

    Centres are fitted on at most ``SAMPLE`` vectors, those with the lowest
    hashes of their keys; every vector is indexed.  Queries scan the nearest
    ``probed_share`` of the lists, ``least_probes`` at least.  Returns
    ``query_id``, ``rank`` (from 1; ties to the smaller key), ``key`` and
    ``score``, the Euclidean distance in double precision.  Vectors that are
    null, zero, of another length than most, or hold a null or non-finite value
    take no part.  Keys are integers; a repeated key counts once, with its
    smallest vector.  Other columns are ignored.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.expr(is_query).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = materialize(rows.where(F.size("vector") == (length["n"] if length else 0)).groupBy("id")
                       .agg(F.min_by(F.struct("vector", "asks"), "vector").alias("row")).select("id", "row.*"), "vectors")

    # Of equal vectors only the first few keys can be anyone's neighbours, and one search serves them all.
    copies = Window.partitionBy("vector").orderBy("id")
    points = materialize(rows.select("id", "vector").withColumn("copy", F.row_number().over(copies))
                         .where(F.col("copy") <= count + 1).drop("copy"), "distinct-vectors")
    asked = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")

    size = points.count()
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    lists = int(np.clip(np.sqrt(size) / 2, 1, MOST_LISTS))
    centres = fit_centres(np.array(sample.tolist(), float).reshape(len(sample), -1), lists) if size else np.zeros((1, 1))
    probes = min(lists, max(least_probes, round(probed_share * lists)))

    kind = f"list int, id long, vector {vectors.schema[vector].dataType.simpleString()}"
    indexed = materialize(points.mapInArrow(_to_lists(centres, 1), kind), "vector-lists")
    blocks = indexed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    stored = indexed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
    probing = (asked.mapInArrow(_to_lists(centres, probes), kind).join(blocks, "list")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))
    found = (stored.groupBy("list", "block").cogroup(probing.groupBy("list", "block"))
             .applyInArrow(_search(count + 1), "query long, near long, score double"))

    nearest = Window.partitionBy("query").orderBy("score", "near")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= count + 1).drop("place")
    # back from one search per distinct vector to every query, which is not its own neighbour
    same = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(
        asked.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    ranks = Window.partitionBy("query_id").orderBy("score", "near")
    return (same.join(best, "query").where("near <> query_id").withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= count).select("query_id", "rank", F.col("near").alias(key), "score"))
