"""Shared SQL fragments of the reference queries (DuckDB dialect).

The reference SQL states what a job returns, written as plainly as possible
(brute-force joins included); tests run it in DuckDB over the same tables
and compare the rows with the Spark job.
"""

from __future__ import annotations

import math

from curbcast.config import HARMONIC_PLAN, HARMONICS, MODEL_FEATURES, WEATHER_MEASURES


def dist_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Haversine distance in miles on a 3963-mile sphere, h capped at 1."""
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lng2} - {lng1}) / 2), 2))"
    )
    return f"(2 * 3963.0::DOUBLE * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0::DOUBLE ELSE {h} END)))"


def harmonics_sql(ts: str) -> str:
    parts = {
        "doy": f"dayofyear({ts})",
        "dow": f"(isodow({ts}) - 1)",
        "hr": f"hour({ts})",
        "min": f"minute({ts})",
    }
    cols = []
    for c, period in HARMONIC_PLAN:
        for fn in ("sin", "cos"):
            for h in HARMONICS:
                cols.append(f"{fn}({2 * math.pi * h!r} * {parts[c]} / {period!r}) AS {fn}_{c}_{h}")
    return ", ".join(cols)


def feature_value_sql(prefix: str = "") -> str:
    """The value of the feature named in ``feature`` for a row, as a CASE."""
    arms = ["WHEN 'intercept' THEN 1.0::DOUBLE"]
    for f in MODEL_FEATURES[1:]:
        arms.append(f"WHEN '{f}' THEN CAST({prefix}{f} AS DOUBLE)")
    return "CASE feature " + " ".join(arms) + " END"


VALID = """valid AS (
  SELECT sourceelementkey AS station_id, occupancydatetime, paidoccupancy, parkingspacecount
  FROM occupancy_readings
  WHERE occupancydatetime IS NOT NULL AND sourceelementkey IS NOT NULL
    AND paidoccupancy IS NOT NULL AND parkingspacecount IS NOT NULL)"""

BUCKETS = """buckets AS (
  SELECT station_id, time_bucket(INTERVAL 5 MINUTE, occupancydatetime, TIMESTAMP '1970-01-01') AS occupancydatetime,
         min(paidoccupancy) AS paidoccupancy, max(parkingspacecount) AS parkingspacecount
  FROM valid GROUP BY ALL)"""

DAILY = "daily AS (SELECT date, " + ", ".join(
    f"quantile_cont({m}, 0.5)::DOUBLE AS {m}" for m in WEATHER_MEASURES
) + " FROM weather_observations WHERE date IS NOT NULL GROUP BY date)"

HISTORY = """history AS (
  SELECT b.station_id, b.occupancydatetime, b.paidoccupancy, b.parkingspacecount,
         d.tmax, d.tmin, d.prcp, d.snow, d.snwd
  FROM buckets b LEFT JOIN daily d ON CAST(b.occupancydatetime AS DATE) = d.date)"""

TRAINING = (
    "training AS (SELECT station_id, occupancydatetime, year(occupancydatetime) AS year, "
    + harmonics_sql("occupancydatetime")
    + ", tmax, tmin, prcp, snow, snwd, parkingspacecount AS space_count, "
    "parkingspacecount - paidoccupancy AS open_spots, paidoccupancy < parkingspacecount AS available FROM history)"
)

FIRSTS = """firsts AS (
  SELECT * FROM pay_station_records WHERE elmntkey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY elmntkey ORDER BY objectid) = 1)"""

CATALOG = """catalog AS (
  SELECT f.elmntkey AS station_id, f.shape_lat AS latitude, f.shape_lng AS longitude,
         l.time_limit_min, l.time_limit_max, l.space_count
  FROM firsts f JOIN station_limits l ON f.elmntkey = l.elmntkey)"""

NEARBY = (
    "nearby AS (SELECT r.request_id, c.station_id, "
    + dist_sql("r.latitude", "r.longitude", "c.latitude", "c.longitude")
    + " AS dist, c.latitude, c.longitude, c.time_limit_min, c.time_limit_max, c.space_count"
    " FROM search_requests r, catalog c"
    " WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL"
    " AND " + dist_sql("r.latitude", "r.longitude", "c.latitude", "c.longitude") + " <= r.blocks * 0.07::DOUBLE)"
)

WITH_MODEL = """with_model AS (
  SELECT request_id, station_id, dist FROM nearby
  WHERE station_id IN (SELECT station_id FROM station_models))"""

RANKED = """ranked AS (
  SELECT request_id, station_id, dist,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(dist, 9), station_id) AS INTEGER) AS station_rank
  FROM with_model)"""

NORMALS = "normals AS (SELECT d.doy, count(w.date) AS n_days, " + ", ".join(
    f"avg(w.{m}) AS {m}" for m in WEATHER_MEASURES
) + """ FROM (SELECT CAST(range AS INTEGER) AS doy FROM range(1, 367)) d
  LEFT JOIN daily w ON abs(dayofyear(w.date) - d.doy) <= 10 GROUP BY d.doy)"""

SLOTS = """slots AS (
  SELECT t.target_date, CAST(i.range AS INTEGER) AS slot_index,
         CAST(t.target_date AS TIMESTAMP) + INTERVAL 1 MINUTE * (480 + 5 * i.range) AS slot
  FROM (SELECT DISTINCT target_date FROM search_requests WHERE target_date IS NOT NULL) t, range(0, 120) i)"""

WEIGHTS = """weights AS (SELECT DISTINCT station_id, feature, weight FROM station_models)"""

SCORES = (
    "pairs AS (SELECT DISTINCT w.station_id, r.target_date FROM with_model w JOIN search_requests r USING (request_id)),\n"
    "slot_rows AS (SELECT p.station_id, p.target_date, s.slot, strftime(s.slot, '%H:%M') AS slot_label, "
    + harmonics_sql("s.slot")
    + ", n.tmax, n.tmin, n.prcp, n.snow, n.snwd, l.space_count FROM pairs p"
    " JOIN slots s ON s.target_date = p.target_date"
    " LEFT JOIN normals n ON n.doy = dayofyear(p.target_date)"
    " LEFT JOIN station_limits l ON l.elmntkey = p.station_id),\n"
    "scores AS (SELECT r.station_id, r.target_date, r.slot, any_value(r.slot_label) AS slot_label,"
    " CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL"
    " ELSE 1 / (1 + exp(-sum(w.weight * v))) END AS probability"
    " FROM slot_rows r JOIN (SELECT *, NULL AS _ FROM weights) w ON w.station_id = r.station_id,"
    " LATERAL (SELECT " + feature_value_sql("r.") + " AS v)"
    " GROUP BY r.station_id, r.target_date, r.slot)"
)

FORECAST = """forecast AS (
  SELECT k.request_id, k.station_id, k.station_rank, k.dist, s.slot, s.slot_label, s.probability
  FROM ranked k JOIN search_requests r USING (request_id)
  JOIN scores s ON s.station_id = k.station_id AND s.target_date = r.target_date)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
