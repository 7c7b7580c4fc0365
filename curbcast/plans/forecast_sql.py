"""Reference SQL (DuckDB) of the forecast jobs in :mod:`curbcast.plans.forecast`.

Scoring is written in long form: every stored weight joined to the value of
its feature, summed per station and slot.
"""

from curbcast.plans.common_sql import (
    CATALOG,
    DAILY,
    FIRSTS,
    FORECAST,
    NEARBY,
    NORMALS,
    RANKED,
    SCORES,
    SLOTS,
    WEIGHTS,
    WITH_MODEL,
    with_ctes,
)

_ALL = (FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED, DAILY, NORMALS, SLOTS, WEIGHTS, SCORES)

PREDICT_PROBA_SQL = with_ctes(*_ALL) + "SELECT station_id, target_date, slot, probability FROM scores"

PREDICT_LABEL_SQL = with_ctes(*_ALL) + """
SELECT station_id, target_date, slot, probability > 0.5 AS available FROM scores
"""

FORECAST_AVAILABILITY_SQL = with_ctes(*_ALL, FORECAST) + "SELECT * FROM forecast"

FORECAST_HEATMAP_PAGE_SQL = with_ctes(*_ALL, FORECAST) + """
SELECT f.request_id, f.station_rank, f.station_id, f.slot_label,
       CAST((hour(f.slot) * 60 + minute(f.slot) - 480) / 5 AS INTEGER) AS slot_index, f.probability,
       CASE WHEN f.probability IS NULL THEN NULL WHEN f.probability > 2.0 / 3 THEN 'Available'
            WHEN f.probability < 1.0 / 3 THEN 'Not available' ELSE 'Maybe' END AS band,
       coalesce(f.slot_label = r.arrival_time, false) AS is_arrival
FROM forecast f JOIN search_requests r USING (request_id)
WHERE f.station_rank BETWEEN 1 AND 8
"""

FORECAST_MATRIX_SQL = with_ctes(*_ALL, FORECAST) + """
SELECT request_id, slot_label,
""" + ",\n".join(
    f"       max(probability) FILTER (WHERE station_rank = {k}) AS rank_{k}" for k in range(1, 9)
) + """
FROM forecast GROUP BY request_id, slot_label
"""

FORECAST_BEST_STATION_PER_SLOT_SQL = with_ctes(*_ALL, FORECAST) + """
SELECT request_id, slot_label, station_id, station_rank, probability FROM forecast
WHERE probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, slot_label ORDER BY round(probability, 12) DESC, station_rank) = 1
"""

FORECAST_ARRIVAL_RANKING_SQL = with_ctes(*_ALL, FORECAST) + """
SELECT f.request_id, f.station_id,
       CAST(row_number() OVER (PARTITION BY f.request_id ORDER BY round(f.probability, 12) DESC, f.station_rank) AS INTEGER) AS arrival_rank,
       f.station_rank, f.probability
FROM forecast f JOIN search_requests r ON r.request_id = f.request_id AND f.slot_label = r.arrival_time
WHERE f.probability IS NOT NULL
"""

FORECAST_DAILY_OUTLOOK_SQL = with_ctes(*_ALL, FORECAST) + """
SELECT request_id, station_id, station_rank,
       CAST(count(*) FILTER (WHERE probability > 0.5) AS INTEGER) AS likely_slots,
       arg_max(slot_label, struct_pack(p := round(probability, 12), neg := -epoch(slot)))
         FILTER (WHERE probability IS NOT NULL) AS best_slot_label,
       arg_max(probability, struct_pack(p := round(probability, 12), neg := -epoch(slot)))
         FILTER (WHERE probability IS NOT NULL) AS max_probability
FROM forecast GROUP BY request_id, station_id, station_rank
"""
