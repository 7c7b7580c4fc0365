"""Reference SQL (DuckDB) of the station jobs in :mod:`curbcast.plans.stations`."""

from curbcast.plans.common_sql import CATALOG, FIRSTS, dist_sql, with_ctes

DEDUPE_PAY_STATIONS_SQL = with_ctes(FIRSTS) + "SELECT * FROM firsts"

BUILD_STATION_CATALOG_SQL = with_ctes(FIRSTS, CATALOG) + "SELECT * FROM catalog"

DUPLICATE_RECORD_DRIFT_SQL = """
WITH recs AS (SELECT * FROM pay_station_records WHERE elmntkey IS NOT NULL),
first AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY elmntkey ORDER BY objectid) = 1)
SELECT r.elmntkey, r.objectid, f.objectid AS first_objectid,
       """ + dist_sql("f.shape_lat", "f.shape_lng", "r.shape_lat", "r.shape_lng") + """ AS drift_miles
FROM recs r JOIN first f ON r.elmntkey = f.elmntkey AND r.objectid <> f.objectid
"""

DISTANCE_FROM_FIRST_RECORD_SQL = f"""
SELECT r.objectid, {dist_sql("f.shape_lat", "f.shape_lng", "r.shape_lat", "r.shape_lng")} AS dist
FROM pay_station_records r, (SELECT * FROM pay_station_records ORDER BY objectid LIMIT 1) f
"""

CATALOG_MISMATCHES_SQL = """
SELECT DISTINCT 'reading_without_record' AS kind, sourceelementkey AS station_id FROM occupancy_readings
WHERE sourceelementkey IS NOT NULL
  AND sourceelementkey NOT IN (SELECT elmntkey FROM pay_station_records WHERE elmntkey IS NOT NULL)
UNION ALL
SELECT DISTINCT 'record_without_limits', elmntkey FROM pay_station_records
WHERE elmntkey IS NOT NULL AND elmntkey NOT IN (SELECT elmntkey FROM station_limits WHERE elmntkey IS NOT NULL)
UNION ALL
SELECT DISTINCT 'limits_without_record', elmntkey FROM station_limits
WHERE elmntkey IS NOT NULL AND elmntkey NOT IN (SELECT elmntkey FROM pay_station_records WHERE elmntkey IS NOT NULL)
"""

MODEL_COVERAGE_BY_AREA_SQL = with_ctes(FIRSTS, CATALOG) + """
SELECT f.paidarea, count(*) AS n_stations,
       count(*) FILTER (WHERE c.station_id IN (SELECT station_id FROM station_models)) AS n_with_model,
       count(*) FILTER (WHERE c.station_id IN (SELECT station_id FROM station_models)) / count(*) AS share_with_model
FROM catalog c JOIN firsts f ON f.elmntkey = c.station_id
GROUP BY f.paidarea
"""
