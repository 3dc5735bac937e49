"""Photos, trained networks and the side tables of the page and image jobs."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from corpuslens.functions.network import Layer, class_probabilities
from corpuslens.operators import audit, classify, images
from corpuslens.plans import image_files, pages, tensors


def test_network_equals_a_naive_loop():
    rng = np.random.default_rng(3)
    image = rng.random((7, 8, 3), dtype=np.float32)
    conv = Layer("conv", rng.normal(size=(3, 3, 3, 2)).astype(np.float32), rng.normal(size=2).astype(np.float32))
    dense = Layer("dense", rng.normal(size=(12, 4)).astype(np.float32), rng.normal(size=4).astype(np.float32))
    last = Layer("dense", rng.normal(size=(4, 2)).astype(np.float32), rng.normal(size=2).astype(np.float32))
    maps = np.zeros((5, 6, 2))
    for y, x, f in itertools.product(range(5), range(6), range(2)):
        maps[y, x, f] = max(0, conv.bias[f] + sum(image[y + a, x + b, c] * conv.weights[a, b, c, f]
                                                  for a, b, c in itertools.product(range(3), repeat=3)))
    flat = [max(maps[2 * y + a, 2 * x + b, f] for a in (0, 1) for b in (0, 1))
            for y, x, f in itertools.product(range(2), range(3), range(2))]
    hidden = [max(0, dense.bias[u] + sum(v * w for v, w in zip(flat, dense.weights[:, u]))) for u in range(4)]
    odds = [math.exp(last.bias[u] + sum(v * w for v, w in zip(hidden, last.weights[:, u]))) for u in range(2)]
    assert np.allclose(class_probabilities(image, [conv, dense, last]), np.array(odds) / sum(odds), atol=1e-4)


def write_jpeg(spark, path, kind, colour):
    """A plain JPEG of 120 x 90 pixels; ``kind`` is one of the JVM's kinds of image, 5 for colour and 10 for grey."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(120, 90, kind)
    for x, y in itertools.product(range(120), range(90)):
        image.setRGB(x, y, colour)
    jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(str(path)))


def test_jpeg_folder_becomes_rgb_tensors_and_a_quarantine(spark, tmp_path):
    photos = tmp_path / "photos"
    (photos / "trip" / "day 1+2").mkdir(parents=True)
    write_jpeg(spark, photos / "red.JPG", 5, 0xC81E14)
    write_jpeg(spark, photos / "trip" / "day 1+2" / "grå æble.jpg", 10, 0x808080)
    (photos / "trip" / "broken.jpg").write_bytes(b"no image, made up for the test")
    rows = {r.path: r for r in image_files.ingest_photos(spark, str(photos), str(tmp_path / "out")).collect()}
    assert set(rows) == {"red.JPG", "trip/day 1+2/grå æble.jpg"}
    red, grey = (np.array(rows[name].pixels).reshape(75, 100, 3) for name in sorted(rows))
    assert np.abs(red - np.array([200, 30, 20]) / 255).max() < 0.012
    assert np.ptp(grey) < 0.012
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).collect() == [("trip/broken.jpg", "undecodable")]


def test_a_saved_model_scores_new_photos(spark, sf001, tmp_path):
    (tmp_path / "photos").mkdir()
    write_jpeg(spark, tmp_path / "photos" / "red.jpg", 5, 0xC81E14)
    rows = image_files.score_new_photos(spark, sf001, str(tmp_path / "photos"), str(tmp_path / "out")).collect()
    photo, checks = [r for r in rows if r.role == "photo"], {r.path: r for r in rows if r.role == "check"}
    assert [r.path for r in photo] == ["red.jpg"] and all(math.isclose(sum(r.probability), 1, abs_tol=1e-6) for r in rows)
    labels = {r.path: r.label for r in image_files.attach_labels(spark, sf001).collect()}
    assert np.mean([r.prediction == labels[path] for path, r in checks.items()]) >= 0.9
    # the same file scores the same alone
    tensors = spark.read.parquet(str(tmp_path / "out/new_photos/photos")).drop("decoded")
    alone = image_files.score_with_saved_model(tensors, str(tmp_path / "out/model"), ["path"]).first()
    assert alone.probability == photo[0].probability


def test_images_of_any_channels_become_rgb_and_train(spark):
    shapes = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 0, 1)]
    rows = [(i, h, 2, c, [float(v) for v in range(h * 2 * c)]) for i, h, c in shapes]
    found = images.to_rgb(spark.createDataFrame(rows, "image_id long, height int, width int, channels int, pixels array<float>"))
    assert {r.image_id: r.pixels for r in found.collect()} == {
        1: [0, 0, 0, 1, 1, 1], 2: [0, 0, 0, 2, 2, 2], 3: [0, 1, 2, 3, 4, 5], 4: [0, 1, 2, 4, 5, 6], 5: []}
    make = np.random.default_rng(1)
    rows = [(i, i % 2, 8, 8, c := 1 + i % 4, (make.random(64 * c) * 50 + 150 * (i % 2)).tolist()) for i in range(24)]
    table = spark.createDataFrame(rows, "image_id long, label int, height int, width int, channels int, pixels array<float>")
    features = classify.image_features(images.scale_pixels(images.to_rgb(table)), ["image_id", "label"])
    model = classify.train(features, 2, 3)
    assert classify.predict(model, features, ["label"]).count() == 24


def test_unusable_tensors_are_written_to_quarantine(spark, sf001, tmp_path):
    rows = tensors.validate_image_tensors(spark, sf001, str(tmp_path)).collect()
    assert rows and sorted(spark.read.parquet(str(tmp_path / "quarantine")).collect()) == sorted(rows)


def test_validation_shuffles_no_pixels(spark, sf001):
    for job in (images.image_problems, images.valid_images):
        table = spark.read.parquet(f"{sf001}/image_tensors.parquet")
        found = job(table, spark.read.parquet(f"{sf001}/class_names.parquet")).select("image_id")
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate" in line]
        assert grouped and not any("pixels" in line for line in grouped)


def test_pages_to_extract_again(spark, tmp_path):
    rows = [("a", 1, 1, "text"), ("a", 4, 2, " - "), ("a", 4, 2, " - "), ("a", 3, 3, None), ("a", None, 4, "x"),
            ("a", 3, 5, "now"), (None, 2, 6, "x"), ("b", None, 7, "x")]
    extracts = spark.createDataFrame(rows, "doc string, page int, page_uid long, text string").withColumn(
        "extracted_at", F.timestamp_seconds("page_uid"))
    per_page = audit.page_audit(extracts)
    assert set(audit.pages_to_extract(per_page).collect()) == {("a", 2, "missing"), ("a", 4, "unreadable"), (None, 1, "missing")}
    assert set(audit.document_audit(per_page).collect()) == {
        ("a", 5, 1, 3, 4, 1, 1, 1), (None, 1, 0, 1, 2, 1, 0, 0), ("b", 1, 1, 0, None, 0, 0, 0)}


def test_audit_writes_its_list(spark, sf001, tmp_path):
    counts = pages.extraction_audit(spark, sf001, str(tmp_path)).agg(F.sum(F.col("missing") + F.col("unreadable"))).first()[0]
    assert spark.read.parquet(str(tmp_path / "extract_again")).count() == counts > 0
