"""The most similar documents of each document.

Documents are dealt into blocks of limited size, and one row of a cross join
compares two blocks.  Only each document's best partners in the other block
leave it, so neither pairs nor words of pairs are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ordering import global_ordinal, top_k_with_close_ties
from corpuslens.session import materialize

BLOCK_DOCS, BLOCK_WORDS = 1024, 1_000_000  # documents and word weights of a block, on average
COMMON = 0.005  # words shared by this part of all pairs are multiplied as matrices
WORDS_AT_ONCE, PRODUCTS_AT_ONCE = 256, 2_000_000
BLOCK = "block int, docs array<string>, words binary, places binary, weights binary"


def tf_idf_vectors(counts: DataFrame, doc: str = "doc") -> DataFrame:
    """``doc, word, weight``: n x ln(documents / documents with the word), scaled to length 1.

    ``counts`` has ``doc, word, n``.  Words that all documents share weigh
    nothing and are left out.
    """
    docs = counts.select(doc).distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("_docs")).where(F.col("_docs") < docs)
    weighed = counts.join(spread, "word").select(doc, "word", (F.col("n") * F.log(docs / F.col("_docs"))).alias("weight"))
    length = weighed.groupBy(doc).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"))
    return weighed.join(length, doc).select(doc, "word", (F.col("weight") / F.col("_length")).alias("weight"))


def _pack(rows: pa.Table) -> pa.Table:
    """One block as a row: its documents, and word, document and weight of every entry in order of words."""
    docs = rows["doc"].combine_chunks().dictionary_encode()
    word = rows["id"].to_numpy()
    order = np.lexsort((docs.indices.to_numpy(), word))
    columns = word[order].astype(np.int64), docs.indices.to_numpy()[order].astype(np.int32), rows["weight"].to_numpy()[order]
    return pa.table({"block": pa.array([rows["block"][0].as_py()], pa.int32()), "docs": pa.array([docs.dictionary.to_pylist()], pa.list_(pa.string())),
                     **{name: pa.array([c.tobytes()], pa.binary()) for name, c in zip(("words", "places", "weights"), columns)}})


def similarities(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], n_left: int, n_right: int) -> np.ndarray:
    """Dot products of all documents of two blocks, each given as ``words`` (ascending), ``places`` and ``weights``."""
    runs = [np.unique(side[0], return_index=True, return_counts=True) for side in (left, right)]
    _, i, j = np.intersect1d(runs[0][0], runs[1][0], assume_unique=True, return_indices=True)
    (start_l, size_l), (start_r, size_r) = ((run[1][at], run[2][at]) for run, at in zip(runs, (i, j)))
    common = size_l * size_r > COMMON * n_left * n_right
    total = np.zeros((n_left, n_right))

    def entries(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the entries of some words, and which of the words each belongs to."""
        word = np.repeat(np.arange(len(size)), size)
        return np.arange(len(word)) - np.repeat(size.cumsum() - size, size) + np.repeat(start, size), word

    frequent = np.flatnonzero(common)
    for part in np.split(frequent, range(WORDS_AT_ONCE, len(frequent), WORDS_AT_ONCE)):
        dense = []
        for side, start, size, docs in ((left, start_l, size_l, n_left), (right, start_r, size_r, n_right)):
            at, word = entries(start[part], size[part])
            dense.append(np.zeros((docs, len(part))))
            dense[-1][side[1][at], word] = side[2][at]
        total += dense[0] @ dense[1].T

    rare = np.flatnonzero(~common)
    at, word = entries(start_l[rare], size_l[rare])
    partners = size_r[rare][word]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(partners.cumsum() // PRODUCTS_AT_ONCE)) + 1):
        other, one = entries(start_r[rare][word[part]], partners[part])
        one = at[part][one]
        cell = left[1][one].astype(np.int64) * n_right + right[1][other]
        total += np.bincount(cell, left[2][one] * right[2][other], total.size).reshape(total.shape)
    return total


def _best_partners(k: int):
    def compare(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for row in batch.to_pylist():
                sides = [tuple(np.frombuffer(row[f"{side}_{name}"], kind) for name, kind in
                               (("words", np.int64), ("places", np.int32), ("weights", np.float64))) for side in ("left", "right")]
                docs = [np.array(row[f"{side}_docs"], dtype=object) for side in ("left", "right")]
                found = similarities(*sides, *map(len, docs))
                if row["left_block"] == row["right_block"]:
                    found = np.triu(found, 1)  # one sum for a pair, so that it is the same both ways
                    ways = [(found + found.T, *docs)]
                else:
                    ways = [(found, *docs), (found.T, *docs[::-1])]
                for values, one, other in ways:
                    least = np.partition(values, -k, axis=1)[:, -k, None] if values.shape[1] > k else 0
                    a, b = np.nonzero((values > 0) & (values >= least * (1 - 1e-7)))
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({"doc": one[a], "other": other[b], "similarity": values[a, b]}), schema=PARTNERS)
    return compare


PARTNERS = pa.schema([("doc", pa.string()), ("other", pa.string()), ("similarity", pa.float64())])


def most_similar(vectors: DataFrame, k: int = 5, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc, other, similarity, rank``: the ``k`` partners of each document with the highest cosine above 0, ties kept.

    ``vectors`` has ``doc, word, weight`` with weights above 0 and length 1.  All
    pairs are compared, so the time grows with the square of the documents.
    """
    vectors = materialize(vectors, "document-vectors")
    size = vectors.agg(F.count_distinct("doc").alias("docs"), F.count("*").alias("words")).first()
    blocks = max(-(-size["docs"] // block_docs), -(-size["words"] // BLOCK_WORDS), 1)
    shared = vectors.groupBy("word").agg(F.count("*").alias("docs")).where("docs > 1").select("word")
    numbered = (vectors.join(global_ordinal(shared, ["word"], "id"), "word")
                .select(F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block"), "doc", F.col("id").cast("long"), "weight"))
    packed = materialize(numbered.groupBy("block").applyInArrow(_pack, BLOCK), "document-blocks")

    left, right = (packed.select(*[F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in ("left", "right"))
    pairs = left.repartition(blocks).join(right.repartition(blocks).hint("shuffle_replicate_nl"), F.col("left_block") <= F.col("right_block"))
    near = materialize(pairs.mapInArrow(_best_partners(k), "doc string, other string, similarity double"), "document-pairs")
    return top_k_with_close_ties(near, k, "similarity", ["doc"]).select("doc", "other", "similarity", "rank")
