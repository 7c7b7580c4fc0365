"""Reference SQL (DuckDB) of the jobs in :mod:`curbcast.plans.outcomes`."""

from curbcast.plans.common_sql import BUCKETS, CATALOG, DAILY, FIRSTS, NORMALS, VALID, WEIGHTS, feature_value_sql, harmonics_sql, with_ctes
from curbcast.plans.forecast_sql import FORECAST_ARRIVAL_RANKING_SQL

ARRIVAL_OUTCOMES_SQL = with_ctes(VALID, BUCKETS, f"arrivals AS ({FORECAST_ARRIVAL_RANKING_SQL})") + """
SELECT a.request_id, a.station_id, a.arrival_rank, a.probability, b.occupancydatetime AS observed_at,
       b.paidoccupancy < b.parkingspacecount AS was_free
FROM arrivals a JOIN search_requests r USING (request_id)
JOIN buckets b ON b.station_id = a.station_id AND CAST(b.occupancydatetime AS DATE) = r.target_date
  AND strftime(b.occupancydatetime, '%H:%M') <= r.arrival_time
QUALIFY row_number() OVER (PARTITION BY a.request_id, a.station_id ORDER BY b.occupancydatetime DESC) = 1
"""

BACKTEST_FORECASTS_SQL = with_ctes(VALID, BUCKETS, FIRSTS, CATALOG, DAILY, NORMALS, WEIGHTS) + f"""
, past AS (
  SELECT b.*, {harmonics_sql("b.occupancydatetime")}, n.tmax, n.tmin, n.prcp, n.snow, n.snwd, c.space_count
  FROM buckets b JOIN catalog c USING (station_id) LEFT JOIN normals n ON n.doy = dayofyear(b.occupancydatetime)
  WHERE strftime(b.occupancydatetime, '%H:%M') BETWEEN '08:00' AND '17:55'),
shown AS (
  SELECT p.station_id, p.occupancydatetime, any_value(p.paidoccupancy < p.parkingspacecount) AS free,
         CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE 1 / (1 + exp(-sum(w.weight * v))) END AS probability
  FROM past p JOIN weights w ON w.station_id = p.station_id, LATERAL (SELECT {feature_value_sql("p.")} AS v)
  GROUP BY p.station_id, p.occupancydatetime)
SELECT station_id, CAST(year(occupancydatetime) AS INTEGER) AS year,
       CASE WHEN probability > 2.0 / 3 THEN 'Available' WHEN probability < 1.0 / 3 THEN 'Not available'
            WHEN probability IS NOT NULL THEN 'Maybe' END AS band,
       count(*) AS n_buckets, avg(probability) AS mean_probability, avg(free::DOUBLE) AS share_free
FROM shown GROUP BY ALL
"""
