"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

import pytest

from curbcast.plans import reports
from tests.conftest import data_root, duck_for

_RATES = """
WITH valid AS (
  SELECT sourceelementkey AS station_id, occupancydatetime, paidoccupancy, parkingspacecount
  FROM occupancy_readings
  WHERE occupancydatetime IS NOT NULL AND sourceelementkey IS NOT NULL
    AND paidoccupancy IS NOT NULL AND parkingspacecount IS NOT NULL),
buckets AS (
  SELECT station_id, time_bucket(INTERVAL 5 MINUTE, occupancydatetime, TIMESTAMP '1970-01-01') AS b,
         min(paidoccupancy) AS paid, max(parkingspacecount) AS cap
  FROM valid GROUP BY ALL)
SELECT station_id, list(paid / cap ORDER BY paid / cap) AS rates FROM buckets WHERE cap > 0 GROUP BY station_id
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_are_rates_near_the_exact_rank(spark, dataset):
    d = os.path.join(data_root(), dataset)
    exact = {sid: rates for sid, rates in duck_for(d).sql(_RATES).fetchall()}
    got = reports.approx_occupancy_quantiles(spark, d).collect()
    assert {r.station_id for r in got} == set(exact)
    for r in got:
        rates = exact[r.station_id]
        n = len(rates)
        assert r.n_buckets == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(rates) if abs(v - value) < 1e-12]
            assert ok and min(abs(i - target) for i in ok) <= tol, (r.station_id, q, value)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_active_stations_within_five_percent(spark, dataset):
    d = os.path.join(data_root(), dataset)
    exact = dict(
        (str(day), (n, m))
        for day, n, m in duck_for(d).sql(
            "SELECT CAST(occupancydatetime AS DATE), count(DISTINCT sourceelementkey), count(*) FROM occupancy_readings "
            "WHERE occupancydatetime IS NOT NULL AND sourceelementkey IS NOT NULL AND paidoccupancy IS NOT NULL "
            "AND parkingspacecount IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = reports.approx_daily_active_stations(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, m = exact[str(r.date)]
        assert r.n_readings == m
        assert abs(r.active_stations - n) <= 0.05 * n
