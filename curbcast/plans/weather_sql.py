"""Reference SQL (DuckDB) of the weather jobs in :mod:`curbcast.plans.weather`."""

from curbcast.plans.common_sql import DAILY, NORMALS, with_ctes

IMPUTE_WEATHER_SQL = with_ctes(DAILY, NORMALS) + """
SELECT t.target_date, n.n_days, n.tmax, n.tmin, n.prcp, n.snow, n.snwd
FROM (SELECT DISTINCT target_date FROM search_requests WHERE target_date IS NOT NULL) t
JOIN normals n ON n.doy = dayofyear(t.target_date)
"""

SEASON_WINDOW_DAYS_SQL = with_ctes(DAILY) + """
SELECT t.target_date, d.date, CAST(dayofyear(d.date) - dayofyear(t.target_date) AS INTEGER) AS doy_gap
FROM (SELECT DISTINCT target_date FROM search_requests WHERE target_date IS NOT NULL) t, daily d
WHERE abs(dayofyear(d.date) - dayofyear(t.target_date)) <= 10
"""

WEATHER_NORMALS_BY_DAY_SQL = with_ctes(DAILY, NORMALS) + "SELECT * FROM normals"

WEATHER_GAP_DAYS_SQL = with_ctes(DAILY) + """
, span AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM weather_observations WHERE date IS NOT NULL)
SELECT s.date, d.date IS NOT NULL AS has_row,
       CAST(CASE WHEN d.date IS NULL THEN 5
            ELSE (d.tmax IS NULL)::INT + (d.tmin IS NULL)::INT + (d.prcp IS NULL)::INT
               + (d.snow IS NULL)::INT + (d.snwd IS NULL)::INT END AS INTEGER) AS missing_measures
FROM span s LEFT JOIN daily d ON d.date = s.date
WHERE d.date IS NULL OR d.tmax IS NULL OR d.tmin IS NULL OR d.prcp IS NULL OR d.snow IS NULL OR d.snwd IS NULL
"""

WEATHER_GAUGE_COMPLETENESS_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       avg((tmax IS NULL)::DOUBLE) AS null_tmax, avg((tmin IS NULL)::DOUBLE) AS null_tmin,
       avg((prcp IS NULL)::DOUBLE) AS null_prcp, avg((snow IS NULL)::DOUBLE) AS null_snow,
       avg((snwd IS NULL)::DOUBLE) AS null_snwd
FROM weather_observations WHERE date IS NOT NULL GROUP BY ALL
"""
