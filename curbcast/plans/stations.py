"""Station jobs: de-duplicated records, the catalogue and source checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.operators import stations
from curbcast.plans import common
from curbcast.sources import store, tables


def dedupe_pay_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first raw record (in file order) of each station key, unchanged."""
    return stations.first_record_per_key(tables.pay_station_records(spark, data_dir))


def duplicate_record_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each later record of a repeated key lies from its first."""
    return stations.duplicate_record_drift(tables.pay_station_records(spark, data_dir))


def distance_from_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every pay-station record from the first, for lists without a destination."""
    return stations.distance_from_first_record(tables.pay_station_records(spark, data_dir))


def build_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store station coordinates and the searchable catalogue.

    The coordinate table covers every record key, with or without limits;
    the catalogue is its inner join with the limits.
    """
    coords_at = store.table_location(spark, data_dir, "station_coordinates")
    catalog_at = store.table_location(spark, data_dir, "station_catalog")
    store.write_table(common.station_coordinates(spark, data_dir), coords_at)
    coords = spark.read.parquet(coords_at)
    store.write_table(stations.station_catalog(coords, tables.station_limits(spark, data_dir)), catalog_at)
    return spark.read.parquet(catalog_at)


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys present in one source but missing from another."""
    return stations.catalog_mismatches(
        tables.occupancy_readings(spark, data_dir),
        tables.pay_station_records(spark, data_dir),
        tables.station_limits(spark, data_dir),
    )


def model_coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid area: catalogue stations and those with a model in the store."""
    firsts = stations.first_record_per_key(
        tables.pay_station_records(spark, data_dir).select("objectid", "elmntkey", "paidarea")
    ).select(F.col("elmntkey").alias("station_id"), "paidarea")
    cat = common.catalogue(spark, data_dir).select("station_id").join(firsts, "station_id")
    with_model = common.model_weights(spark, data_dir).select("station_id").distinct().withColumn("m", F.lit(1))
    g = cat.join(with_model, "station_id", "left").groupBy("paidarea").agg(
        F.count(F.lit(1)).alias("n_stations"), F.count("m").alias("n_with_model")
    )
    return g.withColumn("share_with_model", F.col("n_with_model") / F.col("n_stations"))
