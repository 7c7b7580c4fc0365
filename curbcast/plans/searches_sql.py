"""Reference SQL (DuckDB) of the search jobs in :mod:`curbcast.plans.searches`.

The radius and nearest-station searches are written as brute-force joins of
every search with every catalogue station.
"""

from curbcast.plans.common_sql import CATALOG, FIRSTS, NEARBY, RANKED, SLOTS, WITH_MODEL, dist_sql, with_ctes

_LIMIT_TEXT = """CASE WHEN {b} <> {a} AND {b} <> 0
  THEN printf('%g', {a} / d) || ' to ' || printf('%g', {b} / d) || ' ' || u
  ELSE printf('%g', {a} / d) || ' ' || u END"""

_UNITS = """CROSS JOIN LATERAL (SELECT
  CASE WHEN {a} > 1440 THEN 1440.0::DOUBLE WHEN {a} > 60 THEN 60.0::DOUBLE ELSE 1.0::DOUBLE END AS d,
  CASE WHEN {a} > 1440 THEN 'day' WHEN {a} > 60 THEN 'hour' ELSE 'min' END AS u)"""

SEARCH_RADIUS_SQL = """
SELECT request_id, latitude, longitude, target_date, arrival_time, blocks * 0.07::DOUBLE AS radius
FROM search_requests
"""

NEARBY_STATION_SEARCH_SQL = with_ctes(FIRSTS, CATALOG, NEARBY) + """
SELECT request_id, station_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(dist, 9), station_id) AS INTEGER) AS position,
       dist, latitude, longitude, time_limit_min, time_limit_max, space_count
FROM nearby
"""

RADIUS_FILTER_DEFAULT_SQL = with_ctes(FIRSTS, CATALOG) + """
SELECT station_id, dist FROM (
  SELECT station_id, """ + dist_sql("47.6205::DOUBLE", "-122.3493::DOUBLE", "latitude", "longitude") + """ AS dist
  FROM catalog WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE dist <= 0.3::DOUBLE
"""

STATIONS_WITH_MODEL_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL) + "SELECT * FROM with_model"

RANK_BY_DISTANCE_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED) + """
SELECT request_id, station_id, station_rank, dist FROM ranked
"""

PAGE_STATIONS_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED) + """
SELECT request_id, station_id, station_rank, station_rank - 8 AS page_position, dist
FROM ranked WHERE station_rank BETWEEN 9 AND 16
"""

RESULT_COUNTS_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED) + """
SELECT r.request_id, count(k.station_id) AS n_stations,
       CAST(ceil(count(k.station_id) / 8) AS INTEGER) AS n_pages,
       CAST(least(8, count(k.station_id)) AS INTEGER) AS page1_count
FROM search_requests r LEFT JOIN ranked k USING (request_id)
GROUP BY r.request_id
"""

NEARBY_CAPACITY_SQL = with_ctes(FIRSTS, CATALOG, NEARBY) + """
SELECT r.request_id, count(n.station_id) AS n_nearby, CAST(coalesce(sum(n.space_count), 0) AS BIGINT) AS total_spaces
FROM search_requests r LEFT JOIN nearby n USING (request_id)
GROUP BY r.request_id
"""

REQUESTS_WITHOUT_RESULTS_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL) + """
SELECT request_id,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_location'
            WHEN request_id NOT IN (SELECT request_id FROM nearby) THEN 'no_station_in_radius'
            ELSE 'no_model' END AS reason
FROM search_requests
WHERE request_id NOT IN (SELECT request_id FROM with_model)
"""

DISTINCT_SEARCHES_SQL = """
SELECT request_id, session_id, requested_at, n_submissions FROM (
  SELECT request_id, session_id, requested_at,
         count(*) OVER w AS n_submissions,
         row_number() OVER (w ORDER BY requested_at, request_id) AS rn
  FROM search_requests
  WINDOW w AS (PARTITION BY session_id, latitude, longitude, blocks, target_date, arrival_time))
WHERE rn = 1
"""

NEAREST_STATION_PER_REQUEST_SQL = with_ctes(FIRSTS, CATALOG) + """
SELECT request_id, station_id, dist, dist <= blocks * 0.07::DOUBLE AS within_radius FROM (
  SELECT r.request_id, r.blocks, c.station_id,
         """ + dist_sql("r.latitude", "r.longitude", "c.latitude", "c.longitude") + """ AS dist
  FROM search_requests r, catalog c
  WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY round(dist, 9), c.station_id) = 1)
"""

STATION_SEARCH_DEMAND_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED) + """
SELECT c.station_id,
       (SELECT count(*) FROM nearby n WHERE n.station_id = c.station_id) AS n_searches,
       (SELECT count(*) FROM ranked k WHERE k.station_id = c.station_id AND k.station_rank <= 8) AS n_first_page,
       (SELECT avg(dist) FROM nearby n WHERE n.station_id = c.station_id) AS mean_dist
FROM catalog c
"""

STATION_SUMMARY_SQL = with_ctes(FIRSTS, CATALOG, NEARBY) + """
SELECT request_id, station_id, """ + _LIMIT_TEXT.format(a="time_limit_min", b="time_limit_max") + """ AS limit_text,
       round(dist * 1609.34::DOUBLE, 2) AS dist_m, space_count
FROM nearby """ + _UNITS.format(a="time_limit_min") + """
"""

LIMIT_TEXT_SUMMARY_SQL = with_ctes(FIRSTS, CATALOG) + """
SELECT """ + _LIMIT_TEXT.format(a="time_limit_min", b="time_limit_max") + """ AS limit_text,
       count(*) AS n_stations, CAST(sum(space_count) AS BIGINT) AS total_spaces
FROM catalog """ + _UNITS.format(a="time_limit_min") + """
GROUP BY 1
"""

SLOT_GRID_SQL = with_ctes(SLOTS) + """
SELECT target_date, slot_index, slot, strftime(slot, '%H:%M') AS slot_label FROM slots
"""

SLOT_LABELS_SQL = """
SELECT request_id, arrival_time, printf('%02d:%02d', h, m) AS arrival_label,
       (h * 60 + m - 480) / 5.0::DOUBLE AS arrival_index,
       ((h * 60 + m - 480) % 5 = 0 AND (h * 60 + m - 480) / 5.0 BETWEEN 0 AND 119) AS on_grid
FROM (SELECT request_id, arrival_time,
             CAST(split_part(arrival_time, ':', 1) AS INTEGER) AS h,
             CAST(split_part(arrival_time, ':', 2) AS INTEGER) AS m
      FROM search_requests)
"""

ATTACH_CAPACITY_SQL = with_ctes(FIRSTS, CATALOG, NEARBY, WITH_MODEL, RANKED, SLOTS) + """
SELECT k.request_id, k.station_id, s.slot, l.space_count AS parkingspacecount
FROM ranked k JOIN search_requests r USING (request_id)
JOIN station_limits l ON l.elmntkey = k.station_id
JOIN slots s ON s.target_date = r.target_date
"""
