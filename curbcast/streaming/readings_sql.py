"""Reference SQL (DuckDB) of the final tables of the reading streams."""

from curbcast.plans.common_sql import BUCKETS, VALID, with_ctes

STREAM_OCCUPANCY_BUCKETS_SQL = with_ctes(VALID, BUCKETS) + """
SELECT station_id, occupancydatetime AS bucket_start, paidoccupancy, parkingspacecount FROM buckets
"""

STREAM_STATION_LATEST_READING_SQL = with_ctes(VALID) + """
SELECT station_id, occupancydatetime, paidoccupancy, parkingspacecount,
       parkingspacecount - paidoccupancy AS open_spots
FROM valid
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY occupancydatetime DESC, paidoccupancy DESC, parkingspacecount DESC) = 1
"""
