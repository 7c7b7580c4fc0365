"""Reference SQL (DuckDB) of the final tables of the search streams."""

from curbcast.plans.forecast_sql import FORECAST_AVAILABILITY_SQL

STREAM_SEARCH_FORECASTS_SQL = FORECAST_AVAILABILITY_SQL

STREAM_SEARCHES_PER_HOUR_SQL = """
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM search_requests GROUP BY 1
"""
