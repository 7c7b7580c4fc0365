"""Reference SQL (DuckDB) of the model jobs in :mod:`curbcast.plans.models`."""

from curbcast.plans.common_sql import (
    BUCKETS,
    CATALOG,
    DAILY,
    FIRSTS,
    HISTORY,
    NEARBY,
    TRAINING,
    VALID,
    WEIGHTS,
    feature_value_sql,
    with_ctes,
)

_SCORED = (
    "scored AS (SELECT t.station_id, t.year, t.occupancydatetime, any_value(t.available) AS available,"
    " CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL"
    " ELSE 1 / (1 + exp(-sum(w.weight * v))) END AS p"
    " FROM training t JOIN weights w ON w.station_id = t.station_id,"
    " LATERAL (SELECT " + feature_value_sql("t.") + " AS v)"
    " GROUP BY t.station_id, t.year, t.occupancydatetime)"
)

_QUALITY = """count(*) AS n_rows, count(p) AS n_scored,
       avg(CASE WHEN p IS NOT NULL THEN ((p > 0.5) = available)::DOUBLE END) AS accuracy,
       avg(CASE WHEN p IS NOT NULL THEN pow(p - available::DOUBLE, 2) END) AS brier,
       avg(CASE WHEN p IS NOT NULL THEN available::DOUBLE END) AS base_rate"""

EVALUATE_STATION_MODELS_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY, TRAINING, WEIGHTS, _SCORED) + f"""
SELECT station_id, {_QUALITY} FROM scored WHERE year = 2023 GROUP BY station_id
"""

MODEL_DRIFT_BY_YEAR_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY, TRAINING, WEIGHTS, _SCORED) + f"""
SELECT station_id, CAST(year AS INTEGER) AS year, {_QUALITY} FROM scored GROUP BY station_id, year
"""

MODEL_FEATURE_STATS_SQL = with_ctes(WEIGHTS) + """
SELECT feature, count(DISTINCT station_id) AS n_stations, avg(weight) AS mean_weight,
       min(weight) AS min_weight, max(weight) AS max_weight, avg((weight > 0)::DOUBLE) AS share_positive
FROM weights GROUP BY feature
"""

FORECAST_ACCURACY_BY_SLOT_SQL = with_ctes(VALID, BUCKETS, DAILY, HISTORY, TRAINING, WEIGHTS, _SCORED) + f"""
SELECT strftime(occupancydatetime, '%H:%M') AS slot_label, {_QUALITY}
FROM scored
WHERE year = 2023 AND hour(occupancydatetime) * 60 + minute(occupancydatetime) BETWEEN 480 AND 1075
GROUP BY 1
"""

MODEL_TRAINING_BACKLOG_SQL = with_ctes(VALID, BUCKETS, FIRSTS, CATALOG, NEARBY) + """
SELECT c.station_id, coalesce(h.n, 0) AS n_buckets, coalesce(h.classes = 2, false) AS can_train, coalesce(s.n, 0) AS n_searches
FROM catalog c
LEFT JOIN (SELECT station_id, count(*) AS n, count(DISTINCT paidoccupancy < parkingspacecount) AS classes
           FROM buckets WHERE year(occupancydatetime) BETWEEN 2018 AND 2022 GROUP BY station_id) h USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS n FROM nearby GROUP BY station_id) s USING (station_id)
WHERE c.station_id NOT IN (SELECT station_id FROM station_models)
"""
