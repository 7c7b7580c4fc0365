"""Small hand-worked cases for the operators and column functions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from curbcast.functions.calendar import calendar_parts, harmonic_features, slot_label
from curbcast.functions.geo import great_circle_distance
from curbcast.operators import features, readings, search, stations, weather

T = dt.datetime


def test_daily_median_skips_nulls(spark):
    obs = spark.createDataFrame(
        [(dt.date(2024, 1, 1), v) for v in (1.0, 2.0, None, 4.0, 10.0)] + [(None, 99.0)],
        "date date, tmax double",
    )
    out = weather.daily_weather(obs, measures=("tmax",)).collect()
    assert [(r.date, r.tmax) for r in out] == [(dt.date(2024, 1, 1), 3.0)]


def test_resample_five_minutes_min_and_max(spark):
    df = spark.createDataFrame(
        [
            (1, T(2024, 1, 1, 8, 0), 5, 7),
            (1, T(2024, 1, 1, 8, 4), 3, 7),
            (1, T(2024, 1, 1, 8, 5), 7, 7),
            (1, T(2024, 1, 1, 8, 16), 6, 8),
        ],
        "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int",
    )
    out = sorted(tuple(r) for r in readings.resample(df).collect())
    assert out == [
        (1, T(2024, 1, 1, 8, 0), 3, 7),
        (1, T(2024, 1, 1, 8, 5), 7, 7),
        (1, T(2024, 1, 1, 8, 15), 6, 8),
    ]


def test_resample_epoch_aligned_odd_width(spark):
    df = spark.createDataFrame(
        [(1, T(2024, 1, 1, 8, 3), 1, 2)],
        "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int",
    )
    out = readings.resample(df, "7 minutes").collect()
    assert out[0].occupancydatetime == T(2024, 1, 1, 7, 57)


def test_first_record_keeps_null_coordinates(spark):
    recs = spark.createDataFrame(
        [(1, 10, None, 5.0), (2, 10, 3.0, 6.0), (3, None, 1.0, 1.0)],
        "objectid long, elmntkey long, shape_lat double, shape_lng double",
    )
    out = [tuple(r) for r in stations.first_record_per_key(recs).collect()]
    assert out == [(1, 10, None, 5.0)]


def test_season_window_does_not_wrap(spark):
    daily = spark.createDataFrame(
        [(dt.date(2023, 1, 1) + dt.timedelta(days=i),) for i in range(365)], "date date"
    )
    targets = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2024, 12, 31),)], "target_date date")
    out = weather.season_window_days(targets, daily).collect()
    early = sorted(r.date.timetuple().tm_yday for r in out if r.target_date == dt.date(2025, 1, 3))
    late = sorted(r.date.timetuple().tm_yday for r in out if r.target_date == dt.date(2024, 12, 31))
    assert early == list(range(1, 14))
    # 2024-12-31 is day 366; 2023 has days up to 365.
    assert late == list(range(356, 366))


def test_impute_is_mean_of_daily_medians(spark):
    obs = spark.createDataFrame(
        [(dt.date(2020, 6, 1), 10.0), (dt.date(2020, 6, 1), 20.0), (dt.date(2020, 6, 1), 90.0), (dt.date(2021, 6, 2), 40.0)],
        "date date, tmax double",
    )
    daily = weather.daily_weather(obs, measures=("tmax",))
    normals = weather.normals_by_day_of_year(spark, daily, measures=("tmax",))
    targets = spark.createDataFrame([(dt.date(2025, 6, 1),)], "target_date date")
    row = weather.impute_for_dates(targets, normals).collect()[0]
    assert row.tmax == pytest.approx(30.0)
    assert row.n_days == 2


def test_slot_grid_has_120_slots(spark):
    dates = spark.createDataFrame([(dt.date(2024, 3, 10),)], "target_date date")
    g = features.slot_grid(dates).orderBy("slot_index").collect()
    assert len(g) == 120
    assert g[0].slot == T(2024, 3, 10, 8, 0) and g[-1].slot == T(2024, 3, 10, 17, 55)
    # 2024-03-10 has a daylight-saving gap in many zones; labels stay wall-clock.
    assert g[0].slot_label == "08:00" and g[-1].slot_label == "17:55"


def test_join_weather_keeps_days_without_weather(spark):
    df = spark.createDataFrame(
        [(1, T(2024, 1, 5, 9, 0), 1, 2)],
        "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int",
    )
    daily = spark.createDataFrame([(dt.date(2024, 1, 6), 1.0)], "date date, tmax double")
    out = readings.attach_daily_weather(df, daily).collect()
    assert len(out) == 1 and out[0].tmax is None


def test_distance_one_degree_and_zero(spark):
    df = spark.createDataFrame([(47.0, -122.0, 48.0, -122.0), (47.6205, -122.3493, 47.6205, -122.3493)], "a double, b double, c double, d double")
    out = df.select(great_circle_distance("a", "b", "c", "d").alias("x")).collect()
    assert out[0].x == pytest.approx(69.167398, abs=1e-6)
    assert out[1].x == 0.0


def test_calendar_parts_monday_zero(spark):
    df = spark.createDataFrame([(T(2024, 12, 31, 17, 55),)], "ts timestamp_ntz")
    r = df.select(*[c.alias(n) for n, c in calendar_parts("ts").items()]).collect()[0]
    assert (r.mon, r.day, r.dow, r.doy, r.hr, r.min) == (12, 31, 1, 366, 17, 55)


def test_minute_harmonics(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 10, 15),)], "ts timestamp_ntz")
    h = harmonic_features("ts")
    r = df.select(*[c.alias(n) for n, c in h.items()]).collect()[0]
    assert list(h)[12:16] == ["sin_min_1", "sin_min_2", "cos_min_1", "cos_min_2"]
    assert r.sin_min_1 == pytest.approx(1.0)
    assert r.sin_min_2 == pytest.approx(0.0, abs=1e-12)
    assert r.cos_min_1 == pytest.approx(0.0, abs=1e-12)
    assert r.cos_min_2 == pytest.approx(-1.0)


def test_slot_labels_wall_clock(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    assert df.select(slot_label("ts").alias("s")).collect()[0].s == "02:30"


def test_rank_after_model_filter_and_pages(spark):
    pairs = spark.createDataFrame(
        [(1, s, 0.01 * s) for s in range(1, 24)], "request_id long, station_id long, dist double"
    )
    ranked = search.with_position(pairs, "station_rank")
    pages = {p: sorted(r.station_rank for r in search.page_of(ranked, p, 10).collect()) for p in (1, 2, 3, 4)}
    assert pages[3] == [21, 22, 23] and pages[4] == []
    assert sorted(sum(pages.values(), [])) == list(range(1, 24))


def test_near_ties_ordered_by_rounded_distance_then_id(spark):
    pairs = spark.createDataFrame(
        [(1, 7, 0.1 + 1e-12), (1, 3, 0.1), (1, 5, 0.05)], "request_id long, station_id long, dist double"
    )
    out = sorted((r.position, r.station_id) for r in search.with_position(pairs).collect())
    assert out == [(1, 5), (2, 3), (3, 7)]


def test_training_rows_label_and_open_spots(spark):
    hist = spark.createDataFrame(
        [(1, T(2024, 1, 1, 9, 0), 5, 4, None, None, None, None, None)],
        "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int, "
        "tmax double, tmin double, prcp double, snow double, snwd double",
    )
    r = features.training_rows(hist).collect()[0]
    assert r.open_spots == -1 and r.available is False and r.year == 2024 and r.tmax is None


def test_great_circle_matches_law_of_cosines_away_from_zero(spark):
    df = spark.createDataFrame([(47.6, -122.3, 47.7, -122.2)], "a double, b double, c double, d double")
    x = df.select(great_circle_distance("a", "b", "c", "d").alias("x")).collect()[0].x
    la1, lo1, la2, lo2 = map(math.radians, (47.6, -122.3, 47.7, -122.2))
    cosines = 3963 * math.acos(math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo2 - lo1))
    assert x == pytest.approx(cosines, rel=1e-9)


def test_feature_pipeline_matches_training_rows(spark):
    from pyspark.ml import Pipeline

    from curbcast.config import HARMONIC_COLUMNS
    from curbcast.operators.pipeline import CalendarSplitter, HarmonicExpander

    df = spark.createDataFrame([(T(2024, 6, 3, 9, 35),), (T(2023, 1, 1, 17, 55),)], "occupancydatetime timestamp_ntz")
    model = Pipeline(stages=[CalendarSplitter(), HarmonicExpander(keepInputs=False)]).fit(df)
    out = model.transform(df)
    assert [c for c in out.columns if c.startswith(("sin_", "cos_"))] == list(HARMONIC_COLUMNS)
    direct = df.withColumns(harmonic_features("occupancydatetime"))
    a = sorted(tuple(r) for r in out.select("occupancydatetime", *HARMONIC_COLUMNS).collect())
    b = sorted(tuple(r) for r in direct.select("occupancydatetime", *HARMONIC_COLUMNS).collect())
    assert a == b
    assert "doy" not in out.columns and "mon" in out.columns


def test_likeliest_station_is_found_across_batches(spark):
    from curbcast.operators import scoring
    from curbcast.operators.features import TIME_HARMONICS

    # two searches: equal chances go to the nearer station, stations without a score are passed over
    rows = [(1, 10, 1, None), (1, 11, 2, 0.5), (1, 12, 3, 0.5), (1, 13, 4, -2.0), (2, 13, 1, None)]
    found = spark.createDataFrame(rows, "request_id long, station_id long, station_rank int, z double").coalesce(1)
    # station 13 is the likeliest early in each hour
    weights = {name: F.when((F.col("station_id") == 13) & (F.lit(name) == "sin_min_1"), 4.0) for name in TIME_HARMONICS}
    found = found.withColumns({f"w_{name}": weight for name, weight in weights.items()})
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        best = scoring.likeliest_per_slot(found).orderBy("slot_index").collect()
    finally:
        spark.conf.set(setting, before)
    assert [r.slot_index for r in best] == list(range(120)) and {r.request_id for r in best} == {1}
    late = {i for i in range(120) if -2.0 + 4.0 * math.sin(2.0 * math.pi * (i % 12) / 12) > 0.5}
    assert {r.slot_index: r.station_id for r in best} == {i: 13 if i in late else 11 for i in range(120)}
    assert all(r.station_rank == (4 if r.station_id == 13 else 2) for r in best)
