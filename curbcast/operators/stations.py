"""Pay-station records: de-duplication, the searchable catalogue and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.geo import great_circle_distance


def first_record_per_key(records: DataFrame, key: str = "elmntkey", order: str = "objectid") -> DataFrame:
    """The whole first record (smallest ``order``) of each non-null key.

    The record is kept unchanged, null coordinates included.  ``min_by`` is an
    aggregate with a partial step, so a key with many records is reduced on
    the map side before the shuffle; unlike ``dropDuplicates`` it is
    deterministic.
    """
    cols = records.columns
    first = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("r"))
    )
    return first.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def station_coordinates(records: DataFrame) -> DataFrame:
    """One coordinate row per station key: the first record's position."""
    first = first_record_per_key(records.select("objectid", "elmntkey", "shape_lat", "shape_lng"))
    return first.select(
        F.col("elmntkey").alias("station_id"),
        F.col("shape_lat").alias("latitude"),
        F.col("shape_lng").alias("longitude"),
    )


def station_catalog(coords: DataFrame, limits: DataFrame) -> DataFrame:
    """Inner join of station coordinates and limits on the station key."""
    lim = limits.select(
        F.col("elmntkey").alias("station_id"), "time_limit_min", "time_limit_max", "space_count"
    )
    return coords.join(lim, "station_id", "inner")


def duplicate_record_drift(records: DataFrame) -> DataFrame:
    """For keys with several records: each later record's distance to the first."""
    recs = records.where(F.col("elmntkey").isNotNull()).select("objectid", "elmntkey", "shape_lat", "shape_lng")
    firsts = recs.groupBy("elmntkey").agg(
        F.min_by(F.struct("objectid", "shape_lat", "shape_lng"), F.col("objectid")).alias("f"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    joined = recs.join(firsts, "elmntkey").where(F.col("objectid") != F.col("f.objectid"))
    return joined.select(
        "elmntkey",
        "objectid",
        F.col("f.objectid").alias("first_objectid"),
        great_circle_distance("f.shape_lat", "f.shape_lng", "shape_lat", "shape_lng").alias("drift_miles"),
    )


def distance_from_first_record(records: DataFrame) -> DataFrame:
    """Each record's distance in miles from the first one in file order.

    Null where the record or the first one lacks a coordinate.
    """
    first = records.agg(F.min(F.struct("objectid", "shape_lat", "shape_lng"))).scalar()
    dist = great_circle_distance(first["shape_lat"], first["shape_lng"], "shape_lat", "shape_lng")
    return records.select("objectid", dist.alias("dist"))


def catalog_mismatches(readings: DataFrame, records: DataFrame, limits: DataFrame) -> DataFrame:
    """Station keys present in one source and missing from another."""
    reading_keys = readings.select(F.col("sourceelementkey").alias("station_id")).where(
        F.col("station_id").isNotNull()
    ).distinct()
    record_keys = records.select(F.col("elmntkey").alias("station_id")).where(F.col("station_id").isNotNull()).distinct()
    limit_keys = limits.select(F.col("elmntkey").alias("station_id")).where(F.col("station_id").isNotNull()).distinct()
    parts = [
        ("reading_without_record", reading_keys.join(record_keys, "station_id", "left_anti")),
        ("record_without_limits", record_keys.join(limit_keys, "station_id", "left_anti")),
        ("limits_without_record", limit_keys.join(record_keys, "station_id", "left_anti")),
    ]
    out = None
    for kind, df in parts:
        df = df.select(F.lit(kind).alias("kind"), "station_id")
        out = df if out is None else out.unionByName(df)
    return out
