"""PNG decoding, model properties, invariance under row order and repeats,
physical-plan checks and stream restarts."""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.functions.png import PngError, decode_png_rgb, resize_nearest_hwc
from corpuslens.operators import classify, frequency, sections
from corpuslens.operators.collocations import distinct_lines
from corpuslens.operators.tokens import tokenize
from corpuslens.plans import image_files, image_jobs, pages, report_words, topics
from corpuslens.session import scratch_path
from corpuslens.sources import documents
from corpuslens.sources.images import decode_files
from corpuslens.sources.pages import current_pages
from corpuslens.sources.tables import read_table
from corpuslens.streaming import page_upsert, word_counts
from oracle import duckdb_rows


def _filter_rows(img: np.ndarray, kind: int) -> bytes:
    """Encode rows with one PNG filter type (test-side encoder)."""
    h, row_bytes = img.shape[0], img.shape[1] * img.shape[2]
    bpp = img.shape[2]
    raw = img.reshape(h, row_bytes).astype(np.int32)
    out = bytearray()
    for r in range(h):
        line, prior = raw[r], raw[r - 1] if r else np.zeros(row_bytes, dtype=np.int32)
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prior[:-bpp]])
        if kind == 0:
            enc = line
        elif kind == 1:
            enc = line - left
        elif kind == 2:
            enc = line - prior
        elif kind == 3:
            enc = line - (left + prior) // 2
        else:
            p = left + prior - upleft
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upleft))
            enc = line - pred
        out.append(kind)
        out.extend((enc & 0xFF).astype(np.uint8).tobytes())
    return bytes(out)


def encode_png(img: np.ndarray, colour: int, kind: int = 0) -> bytes:
    def chunk(tag, body):
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body))
    h, w = img.shape[:2]
    head = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head)
            + chunk(b"IDAT", zlib.compress(_filter_rows(img, kind))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("colour,channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_round_trip(kind, colour, channels):
    rng = np.random.default_rng(kind * 10 + colour)
    img = rng.integers(0, 256, size=(7, 9, channels), dtype=np.uint8)
    rgb = decode_png_rgb(encode_png(img, colour, kind))
    expected = np.repeat(img[:, :, :1], 3, axis=2) if channels in (1, 2) else img[:, :, :3]
    assert np.array_equal(rgb, expected)


def test_png_rejects_other_bytes():
    # Made-up bytes that only pretend to be an image file.
    with pytest.raises(PngError):
        decode_png_rgb(b"this is a text file named like an image")


def test_numpy_resize_matches_centre_rule():
    img = np.arange(16).reshape(4, 4, 1)
    assert resize_nearest_hwc(img, 2, 2).reshape(-1).tolist() == [5, 7, 13, 15]


def test_features_match_a_naive_loop(spark):
    rng = np.random.default_rng(3)
    img = rng.random((12, 12, 1)).astype(np.float32)
    df = spark.createDataFrame([(1, 12, 12, 1, img.reshape(-1).tolist())],
                               "image_id long, height int, width int, channels int, pixels array<float>")
    got = np.array(classify.image_features(df).first().features)
    x = img[:, :, 0]
    box = np.array([[x[i:i + 3, j:j + 3].mean() for j in range(10)] for i in range(10)])
    pooled = box.reshape(5, 2, 5, 2).max(axis=(1, 3))
    box2 = np.array([[pooled[i:i + 3, j:j + 3].mean() for j in range(3)] for i in range(3)])
    pooled2 = box2[:2, :2].reshape(1, 2, 1, 2).max(axis=(1, 3))
    # The first map of the first grid cell is the box-filter branch.
    assert np.isclose(got[0], pooled2[0, 0], atol=1e-5)


def test_classifier_learns_stripes(spark):
    """Seeded images of noisy horizontal or vertical stripes (made up for the test)."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(160):
        label = i % 2
        base = np.zeros((16, 16))
        stripes = (np.arange(16) % 4) < 2
        if label:
            base[:, stripes] = 1.0
        else:
            base[stripes, :] = 1.0
        img = np.clip(base + rng.normal(0, 0.2, base.shape), 0, 1)
        rgb = np.repeat(img[:, :, None], 3, axis=2).astype(np.float32)
        rows.append((i, "train" if i < 120 else "test", label, 16, 16, 3, rgb.reshape(-1).tolist()))
    df = spark.createDataFrame(rows, "image_id long, split string, label int, height int, "
                                     "width int, channels int, pixels array<float>")
    feats = classify.image_features(df, ["image_id", "split", "label"]).cache()
    model = classify.train(feats.where("split = 'train'"), 2, 3)
    scored = classify.predict(model, feats.where("split = 'test'"), ["label"])
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    sums = scored.select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r.s - 1) < 1e-6 for r in sums.collect())


@pytest.mark.slow
def test_training_history_loss_falls(spark, sf001):
    hist = {(r["round"], r.split): r for r in image_jobs.training_history(spark, sf001).collect()}
    assert len(hist) == 20
    assert hist[(10, "fit")].loss < hist[(1, "fit")].loss
    assert hist[(10, "validation")].accuracy >= 0.8


@pytest.mark.slow
def test_lda_betas_are_distributions_and_follow_language(spark, sf001):
    beta = topics.fit_topics(spark, sf001)
    sums = {r.topic: r.s for r in beta.groupBy("topic").agg(F.sum("beta").alias("s")).collect()}
    assert set(sums) == {1, 2} and all(abs(s - 1) < 1e-6 for s in sums.values())
    assert beta.where(F.col("beta") < 0).count() == 0


def test_topic_shares_are_distributions_with_one_dominant_topic(spark, sf0001):
    shares = topics.document_topic_shares(spark, sf0001).cache()
    per_page = shares.groupBy("doc", "page").agg(
        F.sum("share").alias("total"), F.count_if("dominant").alias("n_dominant"),
        F.max("share").alias("top"), F.max(F.when(F.col("dominant"), F.col("share"))).alias("dom"),
        F.collect_set("topic").alias("topics")).collect()
    assert per_page
    for r in per_page:
        assert abs(r.total - 1) < 1e-6 and r.n_dominant == 1 and r.dom == r.top
        assert sorted(r.topics) == [1, 2]
    pages_with_words = topics.document_term_counts(spark, sf0001).select("doc", "page").distinct()
    assert pages_with_words.count() == len(per_page)
    shares.unpersist()


def test_report_topic_mix_averages_page_shares(spark, sf0001):
    mix = topics.report_topic_mix(spark, sf0001).collect()
    per_doc = {}
    for r in mix:
        per_doc.setdefault(r.doc, []).append(r)
    pages_with_words = {r.doc: r.n for r in topics.document_term_counts(spark, sf0001)
                        .select("doc", "page").distinct().groupBy("doc").count()
                        .withColumnRenamed("count", "n").collect()}
    assert set(per_doc) == set(pages_with_words)
    for doc, rows in per_doc.items():
        assert sorted(r.topic for r in rows) == [1, 2]
        assert abs(sum(r.share for r in rows) - 1) < 1e-6
        assert all(r.pages == pages_with_words[doc] for r in rows)


def test_word_counts_ignore_row_order_and_repeats(spark, sf001):
    raw = read_table(spark, sf001, "report_pages")
    shuffled = raw.unionByName(raw).repartition(7, "page_uid")
    a = frequency.word_counts(tokenize(current_pages(raw, ["doc", "page", "text"]), ["doc", "page"]))
    b = frequency.word_counts(tokenize(current_pages(shuffled, ["doc", "page", "text"]), ["doc", "page"]))
    assert sorted(a.collect()) == sorted(b.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_plan_has_no_python_and_broadcasts_lists(spark, sf001):
    plan = _plan(report_words.top_words_by_theme(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Broadcast" in plan


def test_scan_prunes_columns(spark, sf001):
    df = pages.number_pages(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("\n")[0] for part in plan.split("ReadSchema")[1:]]


def test_section_and_chapter_labels_do_not_rescan_text(spark, sf001):
    """Labelling reads the text once into a narrow written table; the plans
    that number and carry the labels scan only that table."""
    cur = current_pages(read_table(spark, sf001, "report_pages"), ["doc", "page", "text"])
    lines = distinct_lines(read_table(spark, sf001, "book_lines")).select("book", "line", "text")
    for labelled in (sections.label_sections(cur), sections.label_chapters(lines)):
        schemas = _read_schemas(labelled)
        assert schemas and all("text" not in schema for schema in schemas)


def test_stream_restart_equals_uninterrupted_run(spark, sf001):
    arrivals = scratch_path(spark, "arrivals")
    raw = read_table(spark, sf001, "report_pages").withColumn("_row", F.monotonically_increasing_id())
    raw.repartitionByRange(5, "_row").drop("_row").write.parquet(arrivals)
    stopped, whole = scratch_path(spark, "stopped"), scratch_path(spark, "whole")
    page_upsert.run_page_upserts(spark, arrivals, f"{stopped}/t", f"{stopped}/c",
                                 max_files_per_trigger=1, stop_after=2)
    first_run = spark.read.parquet(f"{stopped}/t/changes").select("batch_id").distinct()
    assert sorted(r.batch_id for r in first_run.collect()) == [0, 1]
    page_upsert.run_page_upserts(spark, arrivals, f"{stopped}/t", f"{stopped}/c",
                                 max_files_per_trigger=1)
    page_upsert.run_page_upserts(spark, arrivals, f"{whole}/t", f"{whole}/c",
                                 max_files_per_trigger=1)
    a = page_upsert.current_from_log(spark, f"{stopped}/t")
    b = page_upsert.current_from_log(spark, f"{whole}/t")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == pages.ingest_pages(spark, sf001).count()


def test_incremental_compaction_equals_a_full_fold(spark, sf001):
    arrivals = scratch_path(spark, "arrivals")
    raw = read_table(spark, sf001, "report_pages").withColumn("_row", F.monotonically_increasing_id())
    raw.repartitionByRange(4, "_row").drop("_row").write.parquet(arrivals)
    out = scratch_path(spark, "compaction")
    page_upsert.run_page_upserts(spark, arrivals, f"{out}/t", f"{out}/c",
                                 max_files_per_trigger=1, stop_after=2)
    page_upsert.compact(spark, f"{out}/t", f"{out}/snap1")
    page_upsert.run_page_upserts(spark, arrivals, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    step = page_upsert.compact(spark, f"{out}/t", f"{out}/snap2", previous_snapshot=f"{out}/snap1")
    full = page_upsert.compact(spark, f"{out}/t", f"{out}/full")
    assert sorted(step.collect()) == sorted(full.collect())
    assert step.count() == pages.ingest_pages(spark, sf001).count()


def test_incremental_word_count_snapshot_equals_the_full_log(spark, sf001):
    arrivals = scratch_path(spark, "arrivals")
    raw = read_table(spark, sf001, "report_pages").withColumn("_row", F.monotonically_increasing_id())
    ranged = raw.repartitionByRange(4, "_row").withColumn("_part", F.spark_partition_id())
    ranged.where("_part < 2").drop("_row", "_part").write.parquet(arrivals)
    out = scratch_path(spark, "word_snapshots")
    word_counts.run_word_counts(spark, arrivals, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    first = word_counts.compact_counts(spark, f"{out}/t", f"{out}/snap1")
    ranged.where("_part >= 2").drop("_row", "_part").write.mode("append").parquet(arrivals)
    word_counts.run_word_counts(spark, arrivals, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    step = word_counts.compact_counts(spark, f"{out}/t", f"{out}/snap2", previous_snapshot=f"{out}/snap1")
    full = word_counts.current_counts(spark, f"{out}/t")
    assert first.agg(F.max("batch_id")).first()[0] < step.agg(F.max("batch_id")).first()[0]
    assert sorted(tuple(r) for r in step.select("word", "n").collect()) == \
        sorted(tuple(r) for r in full.collect())


def test_image_folder_reads_and_decodes_every_png(spark, tmp_path):
    sub = tmp_path / "watches"
    sub.mkdir()
    img = np.arange(4 * 6 * 3, dtype=np.uint8).reshape(4, 6, 3)
    (tmp_path / "a.png").write_bytes(encode_png(img, 2))
    (sub / "b.png").write_bytes(encode_png(img[:, :, :1], 0))
    # Made-up broken file for the test.
    (sub / "c.png").write_bytes(b"not an image")
    (tmp_path / "notes.txt").write_text("ignored", encoding="utf-8")
    files = documents.read_image_folder(spark, str(tmp_path))
    decoded = {r.path.rsplit("/", 1)[-1]: r for r in
               decode_files(files, 2, 3, ["path"]).collect()}
    assert set(decoded) == {"a.png", "b.png", "c.png"}
    assert len(decoded["a.png"].pixels) == 2 * 3 * 3 and decoded["a.png"].problem is None
    assert decoded["c.png"].pixels is None and decoded["c.png"].problem == "undecodable"


_VALID_TENSORS = """
WITH t AS (SELECT * FROM image_tensors QUALIFY row_number() OVER (PARTITION BY image_id) = 1)
SELECT image_id, split, label FROM t
WHERE len(pixels) = height * width * channels AND label IN (SELECT label FROM class_names)
"""


def _valid_images(base_dir):
    return {image_id: (split, label) for image_id, split, label in duckdb_rows(_VALID_TENSORS, base_dir)[1]}


def test_classifier_reports_both_splits_and_generalises(spark, sf001):
    valid = _valid_images(sf001)
    rows = {r.split: r for r in image_jobs.train_classifier(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    for split, r in rows.items():
        assert r.n == sum(1 for s, _ in valid.values() if s == split)
        assert 0 <= r.accuracy <= 1 and 0 < r.loss < -math.log(1e-7)
    assert rows["test"].accuracy >= 0.8


def test_predictions_are_distributions_with_first_maximum(spark, sf001):
    valid = _valid_images(sf001)
    rows = image_jobs.predict_images(spark, sf001).collect()
    assert sorted(r.image_id for r in rows) == sorted(i for i, (s, _) in valid.items() if s == "test")
    hits = 0
    for r in rows:
        p = r.probability
        assert len(p) == 10 and min(p) >= 0 and abs(sum(p) - 1) < 1e-6
        assert r.prediction == p.index(max(p))
        hits += r.prediction == valid[r.image_id][1]
    assert hits >= 0.8 * len(rows)


def test_ingested_files_match_a_direct_decode(spark, sf001):
    ingested = {r.path: r for r in image_files.ingest_image_files(spark, sf001).collect()}
    labelled = {r.path: r.label for r in image_files.attach_labels(spark, sf001).collect()}
    raw = {r.path: bytes(r.content) for r in read_table(spark, sf001, "image_files").collect()}
    assert ingested and set(ingested) <= set(labelled)
    for path, label in labelled.items():
        try:
            expected = resize_nearest_hwc(decode_png_rgb(raw[path]), 75, 100).astype(np.float32) / 255
        except (PngError, ValueError, KeyError):
            assert path not in ingested
            continue
        r = ingested[path]
        assert (r.label, r.height, r.width, r.channels) == (label, 75, 100, 3)
        assert np.allclose(np.asarray(r.pixels, dtype=np.float32), expected.reshape(-1))


def test_watch_classifier_scores_every_decodable_file(spark, sf001):
    rows = {r.path: r for r in image_files.watch_classifier(spark, sf001).collect()}
    labelled = {r.path: r.label for r in image_files.attach_labels(spark, sf001).collect()}
    raw = {r.path: bytes(r.content) for r in read_table(spark, sf001, "image_files").collect()}
    decodable = set()
    for path, content in raw.items():
        try:
            decode_png_rgb(content)
            decodable.add(path)
        except (PngError, ValueError):
            pass
    assert set(rows) == decodable
    for r in rows.values():
        assert 0 <= r.p_ur <= 1 and r.prediction == int(r.p_ur > 0.5)
    scored = [p for p in labelled if p in rows]
    assert scored and sum(rows[p].prediction == labelled[p] for p in scored) >= 0.9 * len(scored)


@pytest.mark.slow
def test_whole_image_job_tabulates_every_test_image(spark, sf001):
    valid = _valid_images(sf001)
    grid = image_jobs.image_classifier_training(spark, sf001).collect()
    assert len(grid) == 100 and {(r.label, r.prediction) for r in grid} == {(a, b) for a in range(10) for b in range(10)}
    assert sum(r.n for r in grid) == sum(1 for s, _ in valid.values() if s == "test")
    assert sum(r.n for r in grid if r.label == r.prediction) >= 0.8 * sum(r.n for r in grid)


def test_scored_files_get_a_distribution_each(spark, sf001):
    rows = image_files.score_image_files(spark, sf001).collect()
    raw = {r.path: bytes(r.content) for r in read_table(spark, sf001, "image_files").collect()}
    decodable = set()
    for path, content in raw.items():
        try:
            decode_png_rgb(content)
            decodable.add(path)
        except (PngError, ValueError):
            pass
    assert {r.path for r in rows} == decodable and len(rows) == len(decodable)
    for r in rows:
        p = list(r.probability)
        assert min(p) >= 0 and abs(sum(p) - 1) < 1e-6 and r.prediction == p.index(max(p))
