"""Yearly station files with headers of their own, stacked by column name."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from curbcast.plans import common, deliveries
from curbcast.sources import station_files, store
from tests.conftest import data_root

# made-up files: columns in any order, a repeated reading, unreadable values and quotes
FILES = {
    "d1/2012/11.csv.gz": "occupancydatetime,paidoccupancy,BlockFaceName,parkingspacecount\n"
    '01/02/2012 05:07:00 PM,4,"A ST, BETWEEN ""B"" AND C ",7.0\n'
    "01/02/2012 12:07:00 AM,4.0, a st,7\n01/02/2012 12:07:00 AM,4.0, a st,7\n01/03/2012 05:07:00 PM,N/A,x,7\n",
    "d1/2014/11.csv.gz": "parkingspacecount,paidparkingrate,paidoccupancy,parkingtimelimitcategory,occupancydatetime\n"
    "9,1.5,3,120.0,2014-05-01 08:00:00\n9,free,3,,2014-05-01 08:05:00\n9,1,3,120,soon\n9,1\n",
    "d2/2014/12.csv.gz": "occupancydatetime,paidoccupancy,parkingspacecount\n",
    "d2/2014/13.csv.gz": "",
    "d2/2014/pay_stations.csv.gz": "ELMNTKEY\n5\n",
}


def _written(folder):
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with gzip.open(f"{folder}/{name}", "wt") as file:
            file.write(text)
    return folder


def test_values_follow_their_files_header(spark, tmp_path):
    data = os.path.join(data_root(), "odd")
    stacked = deliveries.stack_station_years(spark, data, _written(str(tmp_path)))
    later = common.valid_readings(spark, data, *deliveries.READING_DETAILS)
    own = sorted((tuple(r) for r in stacked.where("occupancydatetime < '2018-01-01'").collect()), key=repr)
    nothing = (None,) * 5
    twice = (11, dt.datetime(2012, 1, 2, 0, 7), 4, 7, " a st", None, None, *nothing)
    assert own == sorted(
        [
            twice,
            twice,
            (11, dt.datetime(2012, 1, 2, 17, 7), 4, 7, 'A ST, BETWEEN "B" AND C ', None, None, *nothing),
            (11, dt.datetime(2014, 5, 1, 8, 0), 3, 9, None, None, 120, None, None, 1.5, None, None),
            (11, dt.datetime(2014, 5, 1, 8, 5), 3, 9, None, None, None, *nothing),
        ],
        key=repr,
    )
    rest = stacked.where("occupancydatetime >= '2018-01-01'")
    assert rest.exceptAll(later).isEmpty() and later.exceptAll(rest).isEmpty()
    missing = spark.read.parquet(store.table_location(spark, data, "station_years_without_file")).collect()
    assert {(r.station_id, r.year) for r in missing} == {(11, 2013), (12, 2012), (12, 2013), (13, 2012), (13, 2013)}


def test_headers_are_read_without_the_rest(spark, tmp_path):
    found = station_files.station_files(spark, _written(str(tmp_path))).collect()
    assert {(r.station_id, r.year): r.header.split(",")[0] for r in found} == {
        (11, 2012): "occupancydatetime", (11, 2014): "parkingspacecount", (12, 2014): "occupancydatetime", (13, 2014): "",
    }
    assert station_files._first_line(gzip.compress(b"x" * 200_000 + b"\r\ny")) == "x" * 200_000
