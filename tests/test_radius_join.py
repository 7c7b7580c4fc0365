"""The grid radius join and nearest-station search equal brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curbcast.functions.geo import great_circle_distance
from curbcast.operators import search


def _points(n, seed, spots):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lat0, lng0 = spots[i % len(spots)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.02, 0.02)))
        lng = lng0 + rnd.uniform(-0.02, 0.02)
        if lng > 180:
            lng -= 360
        if lng < -180:
            lng += 360
        out.append((lat, lng))
    return out


SPOTS = [(47.6205, -122.3493), (89.999, 10.0), (-89.995, -170.0), (10.0, 179.999), (10.0, -179.999), (0.0, 0.0)]


def _frames(spark):
    st = [(i + 1, lat, lng) for i, (lat, lng) in enumerate(_points(400, 1, SPOTS))]
    st.append((1000, 47.6205, -122.3493))  # exactly at a destination
    st.append((1001, None, -122.0))  # no position: matches nothing
    rq = [(i + 1, lat, lng, (1 + i % 10) * 0.07) for i, (lat, lng) in enumerate(_points(120, 2, SPOTS))]
    rq.append((500, 47.6205, -122.3493, 0.07))
    rq.append((501, None, None, 0.3))
    rq.append((502, 10.0, 179.9995, 25.0))  # beyond the base radius: a coarser level
    rq.append((503, 47.6205, -122.3493, 3000.0))
    stations = spark.createDataFrame(st, "station_id long, latitude double, longitude double")
    requests = spark.createDataFrame(rq, "request_id long, latitude double, longitude double, radius double")
    return stations, requests


def test_grid_join_equals_brute_force(spark):
    stations, requests = _frames(spark)
    got = search.stations_within_radius(requests, stations).select("request_id", "station_id").collect()
    r = requests.alias("r")
    s = stations.alias("s")
    brute = (
        r.crossJoin(s)
        .withColumn("dist", great_circle_distance("r.latitude", "r.longitude", "s.latitude", "s.longitude"))
        .where(F.col("dist") <= F.col("radius"))
        .select("request_id", "station_id")
        .collect()
    )
    assert sorted(map(tuple, got)) == sorted(map(tuple, brute))
    assert (500, 1000) in set(map(tuple, got))


def test_grid_join_plans_no_cartesian_product(spark):
    stations, requests = _frames(spark)
    plan = search.stations_within_radius(requests, stations)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


FAR_POINTS = [(47.1, -121.0), (0.0, 40.0), (-47.6205, 57.6507), (60.0, 180.0), (60.0, -180.0), (-30.0, -90.0), (90.0, 0.0)]


def test_nearest_equals_brute_force(spark):
    stations, requests = _frames(spark)
    pts = requests.select(F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lng"))
    pts = pts.union(spark.createDataFrame(FAR_POINTS, pts.schema))
    got = search.nearest_station(pts, stations, lambda df: df.checkpoint(eager=True)).collect()
    assert len(got) == len({(r.q_lat, r.q_lng) for r in got})
    got = {(r.q_lat, r.q_lng): r.station_id for r in got}
    s = stations.where(F.col("latitude").isNotNull())
    brute = (
        pts.where(F.col("q_lat").isNotNull()).distinct().crossJoin(s)
        .withColumn("dist", great_circle_distance("q_lat", "q_lng", "latitude", "longitude"))
        .groupBy("q_lat", "q_lng")
        .agg(F.min(F.struct(F.round("dist", 9), "station_id")).alias("b"))
        .collect()
    )
    want = {(r.q_lat, r.q_lng): r.b.station_id for r in brute}
    assert got == want


def test_far_points_open_few_cubes(spark):
    stations, _ = _frames(spark)
    located = stations.where("latitude is not null")
    levels = search._station_cubes(located, search.chord_for_distance(search.BASE_RADIUS_MILES), 8)
    points = spark.createDataFrame(FAR_POINTS, "q_lat double, q_lng double")
    opened = search._cubes_with_nearest(points, levels)
    assert opened.select("q_lat", "q_lng").distinct().count() == len(FAR_POINTS)
    assert opened.count() < 0.1 * len(FAR_POINTS) * levels[0].count()


def test_nearest_without_stations_or_points(spark):
    stations, requests = _frames(spark)
    pts = requests.select(F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lng"))
    save = lambda df: df.checkpoint(eager=True)
    assert search.nearest_station(pts, stations.limit(0), save).isEmpty()
    assert search.nearest_station(pts.limit(0), stations, save).isEmpty()


def test_zero_and_negative_radius(spark):
    stations = spark.createDataFrame(
        [(1, 47.6205, -122.3493), (2, 47.6206, -122.3493)], "station_id long, latitude double, longitude double"
    )
    requests = spark.createDataFrame(
        [(10, 47.6205, -122.3493, 0.0), (11, 47.6205, -122.3493, -0.07)],
        "request_id long, latitude double, longitude double, radius double",
    )
    got = sorted(tuple(r) for r in search.stations_within_radius(requests, stations).select("request_id", "station_id", "dist").collect())
    assert got == [(10, 1, 0.0)]


def test_equal_searches_are_answered_once(spark):
    stations, _ = _frames(spark)
    place = [F.lit(value).alias(name) for name, value in zip(("latitude", "longitude", "radius"), (*SPOTS[0], 0.7))]
    many = spark.range(10_000).select(F.col("id").alias("request_id"), *place)
    joined = search.stations_within_radius(many, stations)
    found = joined.groupBy("station_id", "dist").count().collect()
    once = search.stations_within_radius(many.limit(1), stations).select("station_id", "dist").collect()
    assert sorted((r.station_id, r.dist, r["count"]) for r in found) == sorted((*r, 10_000) for r in once) and once
    places = many.selectExpr("latitude as q_lat", "longitude as q_lng", "radius as q_radius")
    assert search.distinct_places(places).count() == 1
    # the distance is computed below the join that hands the stations to the searches
    lines = joined._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(lines) if "Join Inner" in line]
    distances = [i for i, line in enumerate(lines) if "ASIN" in line.upper()]
    assert "share" in lines[joins[0]] and distances and min(distances) > joins[1]


def test_totals_equal_those_of_the_pairs(spark):
    stations, requests = _frames(spark)
    pairs = search.stations_within_radius(requests, stations)
    totals = search.totals_within_radius(requests, stations, n=F.count("*"))
    assert totals.count() == requests.count()
    found = {r.request_id: r.n for r in totals.where("n is not null").collect()}
    assert found == {r.request_id: r["count"] for r in pairs.groupBy("request_id").count().collect()}
    by_station = {r.station_id: r.n_searches for r in search.searches_by_station(requests, stations).collect()}
    assert by_station == {r.station_id: r["count"] for r in pairs.groupBy("station_id").count().collect()}


def test_first_stations_are_found_among_few_pairs(spark):
    # made up for the test: a dense square of stations around one destination
    stations = spark.range(2500).selectExpr(
        "id as station_id", "47.62 + (id % 50) * 0.0001 as latitude", "-122.35 + floor(id / 50) * 0.0001 as longitude"
    )
    requests = spark.createDataFrame([(1, 47.62251, -122.34752, 0.7)], "request_id long, latitude double, longitude double, radius double")
    every = search.stations_within_radius(requests, stations).where("position <= 8").select("position", "station_id").collect()
    first = search.stations_within_radius(requests, stations, ranks=(1, 8)).select("position", "station_id").collect()
    assert sorted(first) == sorted(every) and len(first) == 8
    places = requests.selectExpr("latitude as q_lat", "longitude as q_lng", "radius as q_radius")
    assert search._pairs_in_reach(places, stations, nearest=8).count() < 250


def test_pairs_arise_in_many_tasks(spark):
    # made up for the test: stations read by one task, searches all around them
    stations = spark.range(0, 2500, 1, 1).selectExpr(
        "id as station_id", "47.6 + (id % 50) * 0.001 as latitude", "-122.35 + floor(id / 50) * 0.001 as longitude"
    )
    places = spark.range(300).selectExpr("47.6 + (id % 20) * 0.002 as q_lat", "-122.35 + floor(id / 20) * 0.002 as q_lng", "(1 + id % 3) * 0.07 as q_radius")
    tasks = search._pairs_in_reach(places, stations).select(F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() > 4


def test_days_asked_of_stations_equal_those_of_the_pairs(spark):
    stations, requests = _frames(spark)
    requests = requests.withColumn("target_date", F.expr("if(request_id % 7 = 0, null, date_add(date'2024-01-01', int(request_id % 3)))"))
    days = search.days_asked_of_stations(requests, stations)
    pairs = search.stations_within_radius(requests, stations, keep=("target_date",)).where("target_date is not null")
    want = {(r.station_id, r.target_date) for r in pairs.select("station_id", "target_date").collect()}
    assert want and sorted(map(tuple, days.collect())) == sorted(want)
    # nothing is ranked for it
    assert "sort_array" not in days._jdf.queryExecution().optimizedPlan().toString()
