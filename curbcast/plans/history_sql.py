"""Reference SQL (DuckDB) of the history jobs in :mod:`curbcast.plans.history`."""

from curbcast.plans.common_sql import BUCKETS, CATALOG, DAILY, FIRSTS, HISTORY, TRAINING, VALID, with_ctes

VALIDATE_OCCUPANCY_READINGS_SQL = """
SELECT source_file, sourceelementkey, occupancydatetime, paidoccupancy, parkingspacecount,
       CASE WHEN occupancydatetime IS NULL THEN 'null_time'
            WHEN sourceelementkey IS NULL THEN 'null_station'
            WHEN paidoccupancy IS NULL THEN 'null_paid'
            ELSE 'null_capacity' END AS reason
FROM occupancy_readings
WHERE occupancydatetime IS NULL OR sourceelementkey IS NULL OR paidoccupancy IS NULL OR parkingspacecount IS NULL
"""

INGEST_OCCUPANCY_HISTORY_SQL = with_ctes(VALID) + """
SELECT station_id, occupancydatetime, paidoccupancy, parkingspacecount,
       CAST(year(occupancydatetime) AS INTEGER) AS year FROM valid
"""

INGEST_WEATHER_DAILY_SQL = with_ctes(DAILY) + "SELECT * FROM daily"

PREPARE_STATION_HISTORY_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY) + "SELECT * FROM history"

BUILD_TRAINING_SET_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY, TRAINING) + "SELECT * FROM training"

JOIN_WEATHER_SQL = with_ctes(VALID, DAILY) + """
SELECT v.station_id, v.occupancydatetime, v.paidoccupancy, v.parkingspacecount,
       d.tmax, d.tmin, d.prcp, d.snow, d.snwd
FROM valid v LEFT JOIN daily d ON CAST(v.occupancydatetime AS DATE) = d.date
"""

RESAMPLE_OCCUPANCY_HOURLY_MEAN_SQL = with_ctes(VALID) + """
SELECT station_id, date_trunc('hour', occupancydatetime) AS bucket_start,
       avg(paidoccupancy) AS paidoccupancy, max(parkingspacecount) AS parkingspacecount,
       count(*) AS n_readings
FROM valid GROUP BY ALL
"""

CALENDAR_FEATURES_SQL = with_ctes(VALID, BUCKETS) + """
SELECT station_id, occupancydatetime,
       CAST(year(occupancydatetime) AS INTEGER) AS yr, CAST(month(occupancydatetime) AS INTEGER) AS mon,
       CAST(day(occupancydatetime) AS INTEGER) AS day, CAST(isodow(occupancydatetime) - 1 AS INTEGER) AS dow,
       CAST(dayofyear(occupancydatetime) AS INTEGER) AS doy, CAST(hour(occupancydatetime) AS INTEGER) AS hr,
       CAST(minute(occupancydatetime) AS INTEGER) AS min
FROM buckets
"""

SORT_CHRONOLOGICAL_SQL = with_ctes(VALID) + """
SELECT station_id, occupancydatetime, paidoccupancy, parkingspacecount,
       rank() OVER (PARTITION BY station_id ORDER BY occupancydatetime) AS seq
FROM valid
"""

STATION_CAPACITY_PERIODS_SQL = with_ctes(VALID) + """
SELECT station_id, parkingspacecount, min(occupancydatetime) AS first_seen,
       max(occupancydatetime) AS last_seen, count(*) AS n_readings
FROM valid GROUP BY ALL
"""

CONFLICTING_READINGS_SQL = with_ctes(VALID) + """
SELECT station_id, occupancydatetime, count(*) AS n_rows, min(paidoccupancy) AS min_paid, max(paidoccupancy) AS max_paid
FROM valid GROUP BY ALL HAVING count(DISTINCT paidoccupancy) >= 2
"""

OVERFULL_READINGS_REPORT_SQL = with_ctes(VALID) + """
SELECT station_id, count(*) AS n_readings,
       count(*) FILTER (WHERE paidoccupancy > parkingspacecount) AS n_overfull,
       count(*) FILTER (WHERE paidoccupancy > parkingspacecount) / count(*) AS share_overfull
FROM valid GROUP BY ALL
"""

CAPACITY_MISMATCH_SQL = with_ctes(VALID, FIRSTS, CATALOG) + """
SELECT c.station_id, c.space_count, min(v.parkingspacecount) AS min_capacity, max(v.parkingspacecount) AS max_capacity,
       count(*) FILTER (WHERE v.parkingspacecount <> c.space_count) AS n_differing
FROM catalog c JOIN valid v ON v.station_id = c.station_id
GROUP BY c.station_id, c.space_count
HAVING count(*) FILTER (WHERE v.parkingspacecount <> c.space_count) > 0
"""

MISSING_STATION_YEARS_SQL = with_ctes(FIRSTS, CATALOG) + """
SELECT c.station_id, CAST(y.range AS INTEGER) AS year
FROM catalog c, range(2018, 2024) y
WHERE NOT EXISTS (
  SELECT 1 FROM occupancy_readings o
  WHERE o.sourceelementkey = c.station_id AND year(o.occupancydatetime) = y.range)
"""

CAPACITY_CHANGE_EVENTS_SQL = with_ctes(VALID) + """,
t AS (SELECT station_id, occupancydatetime AS ts, max(parkingspacecount) AS cap FROM valid GROUP BY ALL),
s AS (SELECT *, lag(ts) OVER w AS before_ts, lag(cap) OVER w AS before_cap,
        last_value(CASE WHEN cap > 0 THEN cap END IGNORE NULLS)
          OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
      FROM t WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, ts AS changed_at, before_ts AS previous_at, before_cap AS capacity_before, cap AS capacity_after,
       coalesce(cap > 0 AND cap <> known, false) AS is_new
FROM s WHERE before_cap <> cap
"""
