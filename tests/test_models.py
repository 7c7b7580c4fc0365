"""Per-station training: planted weights, one-class stations, quality, store."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.operators import scoring
from curbcast.sources import store


def _synthetic_rows(spark, n=6000, seed=3):
    """Made-up model rows with a known logistic relation, for two stations."""
    rnd = random.Random(seed)
    rows = []
    for sid, (b0, b_hr, b_tmax) in ((1, (0.5, 1.5, -0.05)), (2, (-0.3, -1.0, 0.04))):
        for _ in range(n):
            hr = rnd.uniform(-1, 1)
            tmax = rnd.uniform(30, 90)
            tmax_seen = None if rnd.random() < 0.02 else tmax
            z = b0 + b_hr * hr + b_tmax * (tmax - 60)
            y = rnd.random() < 1 / (1 + math.exp(-z))
            rows.append((sid, hr, tmax_seen, y))
    rows += [(3, 0.1, 50.0, True), (3, 0.2, 51.0, True)]  # one class only
    df = spark.createDataFrame(rows, "station_id long, sin_hr_1 double, tmax double, available boolean")
    return df


def test_scoring_nulls_and_absent_weights(spark):
    weights = spark.createDataFrame(
        [(1, "intercept", 0.5), (1, "tmax", 0.1), (2, "intercept", -1.0)], "station_id long, feature string, weight double"
    )
    rows = spark.createDataFrame(
        [(1, 2.0, 5.0), (1, None, 5.0), (2, None, None)], "station_id long, tmax double, space_count double"
    )
    cols = [f for f in ("intercept", "tmax", "space_count")]
    out = scoring.score(rows, scoring.wide_weights(weights, cols), cols, spread_by="tmax").orderBy("station_id", F.col("tmax").desc_nulls_last()).collect()
    assert out[0].probability == pytest.approx(1 / (1 + math.exp(-0.7)))
    assert out[1].probability is None  # a weighted feature is null
    assert out[2].probability == pytest.approx(1 / (1 + math.exp(1.0)))  # tmax has no weight there
