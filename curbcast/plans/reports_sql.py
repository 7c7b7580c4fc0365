"""Reference SQL (DuckDB) of the occupancy reports in :mod:`curbcast.plans.reports`."""

from curbcast.plans.common_sql import BUCKETS, DAILY, HISTORY, VALID, with_ctes

_AREA_BUCKETS = """area_buckets AS (
  SELECT paidparkingarea, sourceelementkey AS station_id,
         time_bucket(INTERVAL 5 MINUTE, occupancydatetime, TIMESTAMP '1970-01-01') AS b,
         min(paidoccupancy) AS paid, max(parkingspacecount) AS cap
  FROM occupancy_readings
  WHERE occupancydatetime IS NOT NULL AND sourceelementkey IS NOT NULL AND paidoccupancy IS NOT NULL
    AND parkingspacecount IS NOT NULL AND paidparkingarea IS NOT NULL
  GROUP BY ALL)"""

DAILY_OCCUPANCY_ROLLUP_SQL = with_ctes(VALID, BUCKETS) + """
SELECT station_id, CAST(occupancydatetime AS DATE) AS date, count(*) AS n_buckets,
       avg((paidoccupancy < parkingspacecount)::DOUBLE) AS share_available,
       max(CASE WHEN parkingspacecount > 0 THEN paidoccupancy / parkingspacecount END) AS peak_rate
FROM buckets GROUP BY ALL
"""

STATION_OPEN_SPOTS_BY_SLOT_SQL = with_ctes(VALID, BUCKETS) + """
SELECT station_id, strftime(occupancydatetime, '%H:%M') AS slot_label, count(*) AS n_buckets,
       avg(parkingspacecount - paidoccupancy) AS mean_open_spots,
       avg((paidoccupancy < parkingspacecount)::DOUBLE) AS share_available
FROM buckets WHERE hour(occupancydatetime) * 60 + minute(occupancydatetime) BETWEEN 480 AND 1075
GROUP BY ALL
"""

STATION_AVAILABILITY_PROFILE_SQL = with_ctes(VALID, BUCKETS) + """
SELECT station_id, CAST(isodow(occupancydatetime) - 1 AS INTEGER) AS dow, CAST(hour(occupancydatetime) AS INTEGER) AS hr,
       count(*) AS n_buckets, avg((paidoccupancy < parkingspacecount)::DOUBLE) AS share_available
FROM buckets GROUP BY ALL
"""

AREA_HOURLY_AVAILABILITY_SQL = with_ctes(_AREA_BUCKETS) + """
SELECT paidparkingarea, CAST(hour(b) AS INTEGER) AS hr, count(*) AS n_buckets, avg((paid < cap)::DOUBLE) AS share_available
FROM area_buckets GROUP BY ALL
"""

MONTHLY_AVAILABILITY_TREND_SQL = with_ctes(_AREA_BUCKETS) + """
SELECT paidparkingarea, CAST(date_trunc('month', b) AS DATE) AS month, count(*) AS n_buckets,
       avg((paid < cap)::DOUBLE) AS share_available
FROM area_buckets GROUP BY ALL
"""

STATION_YEARLY_SUMMARY_SQL = with_ctes(VALID, BUCKETS) + """
, counts AS (SELECT station_id, CAST(year(occupancydatetime) AS INTEGER) AS year, count(*) AS n_readings FROM valid GROUP BY ALL)
, per AS (SELECT station_id, CAST(year(occupancydatetime) AS INTEGER) AS year, count(*) AS n_buckets,
       avg(CASE WHEN parkingspacecount > 0 THEN paidoccupancy / parkingspacecount END) AS occupancy_rate,
       avg((paidoccupancy < parkingspacecount)::DOUBLE) AS share_available
  FROM buckets GROUP BY ALL)
SELECT c.station_id, c.year, c.n_readings, p.n_buckets, p.occupancy_rate, p.share_available
FROM counts c JOIN per p USING (station_id, year)
"""

WEATHER_EFFECT_ON_AVAILABILITY_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY) + """
SELECT CASE WHEN prcp IS NULL THEN 'unknown' WHEN prcp > 0 THEN 'wet' ELSE 'dry' END AS day_kind,
       CAST(hour(occupancydatetime) AS INTEGER) AS hr, count(*) AS n_buckets,
       avg((paidoccupancy < parkingspacecount)::DOUBLE) AS share_available
FROM history GROUP BY ALL
"""

BUSIEST_STATIONS_TOP10_SQL = with_ctes(VALID, BUCKETS) + """
, per AS (SELECT station_id, avg(paidoccupancy / parkingspacecount) AS occupancy_rate, count(*) AS n_buckets
  FROM buckets WHERE parkingspacecount > 0 GROUP BY station_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY occupancy_rate DESC, station_id) AS INTEGER) AS position,
       station_id, occupancy_rate, n_buckets
FROM per ORDER BY occupancy_rate DESC, station_id LIMIT 10
"""
