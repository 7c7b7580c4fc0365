"""Raw text deliveries, capacity changes and search hotspots."""

import csv
import os
from collections import Counter

from curbcast.plans import deliveries, history, history_sql, searches
from curbcast.sources import store
from tests.conftest import compare_with_sql, data_root, duck_for


def _lines(spark, d):
    return spark.read.parquet(f"{d}/feed_lines.parquet").orderBy("file_path", "line_no").collect()


def test_station_files_lose_no_line(spark):
    d = os.path.join(data_root(), "sf0.001")
    loaded = deliveries.ingest_station_files(spark, d)
    location = store.table_location(spark, d, "station_file_history")
    lines = [r for r in _lines(spark, d) if not r.file_path.endswith("/pay_stations.csv")]
    aside = spark.read.parquet(location + "_set_aside").count()
    assert loaded.count() + aside + len({r.file_path for r in lines}) == len(lines)
    names, counts = {}, Counter()
    for r in lines:
        values = next(csv.reader([r.line]))
        if r.line_no == 1:
            names[r.file_path] = values
            continue
        row = dict(zip(names[r.file_path], values))
        try:
            counts[int(r.file_path.split("/")[-1][:-4]), float(row["paidoccupancy"]), float(row["parkingspacecount"])] += 1
        except ValueError:
            pass
    assert counts == Counter((r.station_id, r.paidoccupancy, r.parkingspacecount) for r in loaded.collect())


def test_times_in_both_forms(spark):
    rows = [("12/31/2012 12:05:00 AM",), ("12/31/2012 12:05:00 PM",), ("2015-03-08 02:30:00",), ("soon",), ("13/40/2012 01:00:00 AM",)]
    read = spark.createDataFrame(rows, "v string").selectExpr("array('t') as names", "array(v) as values").select(deliveries.time_of("T").cast("string"))
    assert [r[0] for r in read.collect()] == ["2012-12-31 00:05:00", "2012-12-31 12:05:00", "2015-03-08 02:30:00", None, None]


def test_first_record_gives_a_stations_coordinates(spark):
    d = os.path.join(data_root(), "sf0.001")
    expected, names = {}, {}
    for r in _lines(spark, d):
        if r.file_path.endswith("/pay_stations.csv"):
            values = next(csv.reader([r.line]))
            if r.line_no == 1:
                names = values
            elif (row := dict(zip(names, values)))["ELMNTKEY"]:
                number = lambda name: float(row[name]) if row[name] else None
                expected.setdefault(int(row["ELMNTKEY"]), (number("SHAPE_LAT"), number("SHAPE_LNG")))
    assert {r.station_id: (r.latitude, r.longitude) for r in deliveries.coordinates_from_station_file(spark, d).collect()} == expected


def test_capacity_changes_match_reference_sql(spark):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root(), folder)
        compare_with_sql(history.capacity_change_events(spark, d), duck_for(d), history_sql.CAPACITY_CHANGE_EVENTS_SQL)


def test_hotspots_add_up_to_all_searches(spark):
    d = os.path.join(data_root(), "sf0.01")
    cells = searches.station_search_hotspots(spark, d).collect()
    placed = spark.read.parquet(f"{d}/search_requests.parquet").where("latitude is not null and longitude is not null").count()
    assert sum(r.n_searches for r in cells) == placed
    assert sum(r.n_no_station + r.n_no_model for r in cells) <= searches.requests_without_results(spark, d).count()
