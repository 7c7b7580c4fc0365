"""Stored history: reruns and increments never double or lose rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from curbcast.plans import history, history_sql
from tests.conftest import compare_with_sql, data_root, duck_for


def test_ingest_rerun_and_quarantine_law(spark):
    d = os.path.join(data_root(), "odd")
    first = history.ingest_occupancy_history(spark, d).count()
    again = history.ingest_occupancy_history(spark, d)
    assert again.count() == first
    raw = spark.read.parquet(os.path.join(d, "occupancy_readings.parquet")).count()
    assert first + history.validate_occupancy_readings(spark, d).count() == raw
    compare_with_sql(again, duck_for(d), history_sql.INGEST_OCCUPANCY_HISTORY_SQL)


def test_history_is_ordered_within_each_year_file(spark):
    d = os.path.join(data_root(), "sf0.01")
    df = history.ingest_occupancy_history(spark, d)
    rows = df.withColumn("f", F.input_file_name()).select("f", "station_id", "occupancydatetime").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.station_id, r.occupancydatetime))
    for keys in by_file.values():
        assert keys == sorted(keys)


def test_increment_applied_twice_equals_full_ingest(spark):
    d = os.path.join(data_root(), "odd")
    raw = spark.read.parquet(os.path.join(d, "occupancy_readings.parquet"))
    initial = raw.where((F.year("occupancydatetime") < 2023) | F.col("occupancydatetime").isNull())
    increment = raw.where(F.year("occupancydatetime") == 2023)
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    history.store_history(spark, initial, location, load_id="initial")
    history.append_history_increment(spark, increment, location, "2023")
    out = history.append_history_increment(spark, increment, location, "2023")
    compare_with_sql(out, duck_for(d), history_sql.INGEST_OCCUPANCY_HISTORY_SQL)
