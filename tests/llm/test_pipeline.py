"""The pipeline's stages on a small table with nulls, repeated rows, copies and a hot source."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from corpuslens.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with documents and labels; all texts are made up for the test."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    make, rows = random.Random(2), []
    for doc in range(90):
        text = " ".join(f"{make.choice('abcdefg')}{make.randrange(900)}" for _ in range(make.randint(60, 200)))
        rows.append((doc, text, "en", "hot" if doc % 3 else make.choice(["b", "c", None]), len(text)))
    rows += [(100 + i, rows[i][1], None, "copies", None) for i in range(10)]  # copies of texts under new ids
    rows += [rows[40], rows[40], (200, None, "en", "b", 0), (201, "", "en", "hot", 0), (202, "too short", None, None, 9),
             (203, "again and again " * 60, "en", "b", 960)]
    path = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.collect()]

    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    kept = [tuple(r) for r in good.collect()]
    assert good.columns == docs.columns
    assert Counter(kept) == Counter(r for r in rows if r[0] < 200)

    single = corpus_pipeline.drop_near_duplicates(spark, good, folder)
    unique = [tuple(r) for r in single.collect()]
    lowest = {}
    for row in kept:
        lowest[row[1]] = min(lowest.get(row[1], row), row, key=lambda r: r[0])
    assert single.columns == docs.columns and Counter(unique) == Counter(lowest.values())

    mixed = corpus_pipeline.mix(spark, single, folder)
    taken = Counter(tuple(r) for r in mixed.collect())
    assert mixed.columns == docs.columns and taken.keys() <= set(unique) and max(taken.values()) <= 3
    sizes = {row: len(row[1].split()) for row in unique}
    total, sources = sum(sizes.values()), {row[3] for row in unique}
    assert abs(sum(n * sizes[row] for row, n in taken.items()) - total) <= len(sources) * max(sizes.values())

    packed = corpus_pipeline.pack(spark, spark.createDataFrame([row for row, n in taken.items() for _ in range(n)], COLUMNS), folder)
    tokens, whole = Counter(), {}
    for piece in packed.select("doc_id", "length", "doc_tokens").collect():
        tokens[piece.doc_id] += piece.length
        whole[piece.doc_id] = piece.doc_tokens
    assert tokens == {row[0]: n * whole[row[0]] for row, n in taken.items()}


def test_the_whole_run_packs_documents_that_pass_and_an_empty_table_gives_no_rows(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= set(range(90))
    path = scratch_path(spark, "empty-pipeline-test")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
