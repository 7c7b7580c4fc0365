"""Search jobs: radius, nearby stations, ranking, paging and search reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.config import (
    DEFAULT_DESTINATION,
    DEFAULT_RADIUS_MILES,
    METRES_PER_MILE,
    MILES_PER_BLOCK,
    PAGE_SIZE,
    SLOTS_PER_DAY,
    SPHERE_RADIUS_MILES,
)
from curbcast.functions.calendar import day_slots, grid_position, hhmm
from curbcast.functions.geo import great_circle_distance
from curbcast.functions.text import limit_text
from curbcast.operators import features, search
from curbcast.plans import common
from curbcast.sources import store, tables


def search_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search's walking distance in blocks as a radius in miles."""
    return search.search_radius(tables.search_requests(spark, data_dir))


def nearby_station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations within each search's radius, nearest first.

    ``position`` numbers a request's stations by (distance rounded to 9
    places, station_id).
    """
    near = common.nearby_stations(spark, data_dir)
    return near.select(
        F.col("request_id").cast("long"),
        F.col("station_id").cast("long"),
        "position",
        "dist",
        "latitude",
        "longitude",
        "time_limit_min",
        "time_limit_max",
        "space_count",
    )


def radius_filter_default(
    spark: SparkSession,
    data_dir: str,
    destination: tuple[float, float] = DEFAULT_DESTINATION,
    within: float = DEFAULT_RADIUS_MILES,
) -> DataFrame:
    """Catalogue stations within ``within`` miles of one destination.

    A latitude band (distance is at least the arc of the latitude change)
    discards far stations before the trigonometry.
    """
    lat0, lng0 = destination
    band = within / SPHERE_RADIUS_MILES * 180.0 / 3.141592653589793 * (1 + 1e-9)
    cat = common.catalogue(spark, data_dir).where(F.col("latitude").between(lat0 - band, lat0 + band))
    dist = great_circle_distance(F.lit(lat0), F.lit(lng0), "latitude", "longitude")
    return cat.select("station_id", dist.alias("dist")).where(F.col("dist") <= F.lit(within))


def stations_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby stations of each search that have a model in the store."""
    return common.ranked_stations(spark, data_dir).select("request_id", "station_id", "dist")


def rank_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with a model numbered 1..N per search, nearest first."""
    return common.ranked_stations(spark, data_dir).select("request_id", "station_id", "station_rank", "dist")


def page_stations(spark: SparkSession, data_dir: str, page: int = 2, per_page: int = PAGE_SIZE) -> DataFrame:
    """One page of each search's ranked stations (page 2 of eight by default)."""
    ranked = common.ranked_stations(spark, data_dir, ranks=(1, page * per_page))
    return search.page_of(ranked, page, per_page).select(
        "request_id", "station_id", "station_rank", "page_position", "dist"
    )


def result_counts(spark: SparkSession, data_dir: str, per_page: int = PAGE_SIZE) -> DataFrame:
    """Per search: ranked stations, pages of ``per_page`` and first-page count."""
    req = common.requests_with_radius(spark, data_dir)
    counts = search.totals_within_radius(req, common.modelled_stations(spark, data_dir), n=F.count("*"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return counts.select(
        "request_id",
        n.alias("n_stations"),
        F.ceil(n / F.lit(per_page)).cast("int").alias("n_pages"),
        F.least(F.lit(per_page).cast("long"), n).cast("int").alias("page1_count"),
    )


def nearby_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: catalogue stations and paid spaces within its radius."""
    req = common.requests_with_radius(spark, data_dir)
    near = search.totals_within_radius(req, common.catalogue(spark, data_dir), n=F.count("*"), spaces=F.sum("space_count"))
    return near.select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_nearby"),
        F.coalesce("spaces", F.lit(0)).cast("long").alias("total_spaces"),
    )


def requests_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches that find no station with a model, and why."""
    models = common.model_weights(spark, data_dir).select("station_id").distinct().withColumn("has_model", F.lit(True))
    stations = common.catalogue(spark, data_dir).select("station_id", "latitude", "longitude").join(models, "station_id", "left")
    any_model = F.max(F.coalesce("has_model", F.lit(False)))
    found = search.totals_within_radius(common.requests_with_radius(spark, data_dir), stations, any_model=any_model)
    empty = found.where("any_model is null or not any_model")
    reason = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_location"))
        .when(F.col("any_model").isNull(), F.lit("no_station_in_radius"))
        .otherwise(F.lit("no_model"))
    )
    return empty.select("request_id", reason.alias("reason"))


def distinct_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated submissions of one search in a session collapsed to one row.

    The kept submission is the earliest (ties to the smaller id); grouping
    treats nulls as equal.
    """
    req = tables.search_requests(spark, data_dir)
    keys = ["session_id", "latitude", "longitude", "blocks", "target_date", "arrival_time"]
    first = F.min(F.struct("requested_at", "request_id"))
    g = req.groupBy(*keys).agg(first.alias("f"), F.count(F.lit(1)).alias("n_submissions"))
    return g.select(
        F.col("f.request_id").alias("request_id"),
        "session_id",
        F.col("f.requested_at").alias("requested_at"),
        "n_submissions",
    )


def nearest_station_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest catalogue station of every search with a destination.

    Resolved once per distinct destination (searches cluster on a few), by
    an expanding grid search that never pairs a destination with all
    stations unless nothing is closer.
    """
    req = tables.search_requests(spark, data_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    points = req.select(F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lng"))
    best = search.nearest_station(points, common.catalogue(spark, data_dir), store.checkpointer(spark))
    joined = req.join(
        best, (req.latitude == best.q_lat) & (req.longitude == best.q_lng), "inner"
    )
    return joined.select(
        "request_id",
        "station_id",
        "dist",
        (F.col("dist") <= F.col("blocks") * F.lit(MILES_PER_BLOCK)).alias("within_radius"),
    )


def station_search_demand(spark: SparkSession, data_dir: str, per_page: int = PAGE_SIZE) -> DataFrame:
    """Per catalogue station: searches that found it and first-page showings."""
    req = common.requests_with_radius(spark, data_dir)
    stations = common.catalogue(spark, data_dir)
    demand = search.searches_by_station(req, stations)
    # only stations with a model are shown
    shown = search.searches_by_station(req, common.modelled_stations(spark, data_dir), first=per_page)
    shown = shown.select("station_id", F.col("n_searches").alias("n_first_page"))
    return stations.select("station_id").join(demand, "station_id", "left").join(shown, "station_id", "left").select(
        "station_id",
        F.coalesce("n_searches", F.lit(0)).cast("long").alias("n_searches"),
        F.coalesce("n_first_page", F.lit(0)).cast("long").alias("n_first_page"),
        "mean_dist",
    )


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report line per search result: time limit text, metres, spaces."""
    near = common.nearby_stations(spark, data_dir)
    return near.select(
        "request_id",
        "station_id",
        limit_text("time_limit_min", "time_limit_max").alias("limit_text"),
        F.round(F.col("dist") * F.lit(METRES_PER_MILE), 2).alias("dist_m"),
        "space_count",
    )


def limit_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations and spaces per readable time limit."""
    cat = common.catalogue(spark, data_dir)
    return cat.groupBy(limit_text("time_limit_min", "time_limit_max").alias("limit_text")).agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("space_count").cast("long").alias("total_spaces")
    )


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 120 forecast slots of every target date searches ask about."""
    return features.slot_grid(tables.search_requests(spark, data_dir))


def slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search's arrival time placed on the slot grid."""
    req = tables.search_requests(spark, data_dir)
    parts = F.split(F.trim(F.col("arrival_time")), ":")
    h = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    idx = grid_position(h, m)
    on_grid = (idx == F.floor(idx)) & idx.between(0, SLOTS_PER_DAY - 1)
    return req.select(
        "request_id",
        "arrival_time",
        hhmm(h, m).alias("arrival_label"),
        idx.alias("arrival_index"),
        F.coalesce(on_grid, F.lit(False)).alias("on_grid"),
    )


def attach_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranked station of a search paired with each slot of its date.

    ``parkingspacecount`` is the station's space count from the limits
    table; this is the model input grid before features.
    """
    ranked = common.ranked_stations(spark, data_dir, keep=("target_date",))
    slots = F.explode(day_slots("target_date")).alias("slot")
    return ranked.select("request_id", "station_id", slots, F.col("space_count").alias("parkingspacecount"))


def station_search_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 0.01 degree cell of destinations: searches, and the share that found no station with a model."""
    searches = tables.search_requests(spark, data_dir).where("latitude is not null and longitude is not null")
    without = requests_without_results(spark, data_dir).select("request_id", "reason").dropDuplicates(["request_id"])
    cells = [F.floor(F.col(c) * 100).cast("int").alias(name) for c, name in (("latitude", "lat_cell"), ("longitude", "lng_cell"))]
    found = searches.select("request_id", *cells).join(without, "request_id", "left").groupBy("lat_cell", "lng_cell").agg(
        F.count("*").alias("n_searches"),
        F.count_if(F.col("reason") == "no_station_in_radius").alias("n_no_station"),
        F.count_if(F.col("reason") == "no_model").alias("n_no_model"),
    )
    return found.withColumn("share_without", (F.col("n_no_station") + F.col("n_no_model")) / F.col("n_searches"))
