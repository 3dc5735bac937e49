"""Pixels of many images never lie in a task at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

from corpuslens.functions.slices import IMAGES
from corpuslens.operators.classify import _features_udf
from corpuslens.plans.image_files import score_files
from corpuslens.sources.images import _decoder

MANY = 2 * IMAGES + 3


def test_files_are_decoded_in_slices():
    found = list(_decoder(2, 3).func(iter([pd.Series([b"no image"] * MANY), pd.Series([], dtype=object)])))
    assert [len(part) for part in found] == [IMAGES, IMAGES, 3]


def test_features_are_made_in_slices_and_stay_in_order():
    sides = [10 + i % 3 for i in range(MANY)]
    pixels = pd.Series([np.full(side * side, i, np.float32) for i, side in enumerate(sides)])
    side = pd.Series(sides)
    found = list(_features_udf.func(iter([(pixels, side, side, pd.Series([1] * MANY))])))
    assert [len(part) for part in found] == [IMAGES, IMAGES, 3]
    assert np.allclose([features[0] for part in found for features in part], range(MANY))


def test_files_are_scored_by_one_python_process_per_task(spark):
    files = spark.createDataFrame([("a.png", b"no image")], "path string, content binary")
    layers = spark.createDataFrame([(0, "dense", [22500, 2], [0.0] * 45000, [0.0, 0.0])],
                                   "position int, kind string, shape array<int>, weights array<float>, bias array<float>")
    scored = score_files(files, layers)
    assert scored.columns == ["path", "probability", "prediction"] and scored.count() == 0
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") + plan.count("MapInPandas") == 1
