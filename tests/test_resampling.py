"""Resampling methods and the stored order of readings."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from curbcast.operators import readings

# made-up readings of one bucket, out of order, and of a bucket with one reading
PAID = [(3, 4), (0, 1), (4, 9), (1, 5), (2, 2)]


@pytest.mark.parametrize(
    "method,expected,alone",
    [
        ("min", 1, 7),
        ("max", 9, 7),
        ("mean", 4.2, 7),
        ("median", 4, 7),
        ("sum", 21, 7),
        ("count", 5, 1),
        ("std", statistics.stdev(paid for _, paid in PAID), None),
        ("var", statistics.variance(paid for _, paid in PAID), None),
        ("first", 1, 7),
        ("last", 9, 7),
        (lambda paid: F.max(paid) - F.min(paid), 8, 0),
    ],
)
def test_methods_aggregate_paid_occupancy(spark, method, expected, alone):
    rows = [(1, dt.datetime(2020, 5, 1, 8, minute), paid, 10 + minute) for minute, paid in PAID]
    rows += [(1, dt.datetime(2020, 5, 1, 8, 5), 7, 10), (2, dt.datetime(2020, 5, 1, 8, 0), None, 10)]
    frame = spark.createDataFrame(rows, "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int")
    found = {r.occupancydatetime.minute: r for r in readings.resample(frame.where("station_id = 1"), "5 minutes", method).collect()}
    assert found[0].paidoccupancy == pytest.approx(expected) and found[0].parkingspacecount == 14
    # a bucket whose aggregate is missing, as the spread of one reading, doesn't appear
    assert (found[5].paidoccupancy if 5 in found else None) == alone


def test_unknown_method_is_refused(spark):
    with pytest.raises(ValueError, match="unknown resampling method"):
        readings.resample(spark.createDataFrame([], "station_id long, occupancydatetime timestamp_ntz, paidoccupancy int, parkingspacecount int"), method="mode")


def test_sorted_rows_are_in_order_across_partitions(spark):
    rows = spark.range(2000).select(
        (2020 - F.col("id") % 3).cast("int").alias("year"), (F.col("id") * 7 % 5).alias("station_id"), (F.col("id") * 13 % 997).alias("occupancydatetime")
    )
    found = [tuple(r) for r in readings.sort_chronological(rows).collect()]
    assert found == sorted(found) and len(found) == 2000
