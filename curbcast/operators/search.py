"""Searches: radius, the radius join to stations, nearest station, ranking.

The radius join is a fixed-radius grid search (Bentley, Stanat and Williams,
1977) on the unit sphere.  Points map to 3-D unit vectors; space is cut into
cubes whose edge covers the chord of the search radius.  A station lies in one
cube and a search is copied to those of the 27 cubes around its own that it can reach;
an equi-join on the cube is followed by the search's own radius.  No pair repeats, no cross product
is formed, and the poles and the antimeridian need no special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbcast.config import MAX_BLOCKS, MILES_PER_BLOCK, PAGE_SIZE, SPHERE_RADIUS_MILES
from curbcast.functions.geo import chord_for_distance, grid_cell, great_circle_distance, unit_vector, with_neighbour_cells

# Largest radius in the common case: searches ask for at most 10 blocks.
BASE_RADIUS_MILES = MAX_BLOCKS * MILES_PER_BLOCK

# Searches for a busy place are spread over this many join keys.
SHARES = 32

# Finer grid levels halve the cube edge, so that short walks meet few stations outside their radius.
MIN_LEVEL = -7

# Searches around a busy cube of the grid are spread over this many join keys.
PARTS = 8

# Coarser grid levels double the cube edge; this many levels cover the sphere.
MAX_LEVEL = int(math.ceil(math.log2(2.0 / chord_for_distance(BASE_RADIUS_MILES)))) + 1


def search_radius(requests: DataFrame, miles_per_block: float = MILES_PER_BLOCK) -> DataFrame:
    """Walking distance in blocks turned into a radius in miles."""
    return requests.select(
        "request_id",
        "latitude",
        "longitude",
        "target_date",
        "arrival_time",
        (F.col("blocks") * F.lit(miles_per_block)).alias("radius"),
    )


def _level_edge_col(level, base_radius: float = BASE_RADIUS_MILES):
    """Cube edge of a grid level given as a Column.

    The margin makes up for chords that shrink a little less than the radius.
    """
    return F.lit(chord_for_distance(base_radius) * (1 + 1e-6)) * F.pow(F.lit(2.0), level)


def _level_of_radius(radius, base_radius: float = BASE_RADIUS_MILES):
    """Level of the finest grid whose cube edge covers a radius: 0 for the base radius."""
    level = F.ceil(F.log2(F.greatest(F.col(radius) / F.lit(base_radius), F.lit(2.0**MIN_LEVEL))))
    return F.least(level, F.lit(MAX_LEVEL)).cast("int")


def distinct_places(requests: DataFrame) -> DataFrame:
    """Each destination and radius once (``q_lat, q_lng, q_radius``), however many searches share it."""
    return requests.select("q_lat", "q_lng", "q_radius").distinct()


def _with_own_cubes(points: DataFrame, lat: str, lng: str, base_radius: float) -> DataFrame:
    """Each point with the cube that holds it, on every level up to that of the base radius."""
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(0))))
    return levels.withColumn("cell", grid_cell(lat, lng, _level_edge_col(F.col("level"), base_radius)))


def _within_nearest(places: DataFrame, stations: DataFrame, count: int, base_radius: float) -> DataFrame:
    """Shorten ``within``, where stations are dense, to a distance that surely holds the ``count`` nearest.

    A cube that holds a place and ``count`` stations has them no farther off than its
    diagonal.  So what a search for the first few looks at doesn't grow with all
    stations around it.
    """
    full = _with_own_cubes(stations.where("latitude is not null and longitude is not null"), "latitude", "longitude", base_radius)
    full = full.groupBy("level", "cell").agg(F.count("*").alias("n")).where(F.col("n") >= count).drop("n")
    place = ["q_lat", "q_lng", "q_radius"]
    smallest = _with_own_cubes(places.select(*place), "q_lat", "q_lng", base_radius).join(full, ["level", "cell"]).groupBy(*place).agg(F.min("level").alias("level"))
    chord = F.least(F.lit(math.sqrt(3.0)) * _level_edge_col(F.col("level"), base_radius), F.lit(2.0))
    # the margin keeps stations that tie once distances are rounded
    diagonal = F.lit(2.0 * SPHERE_RADIUS_MILES) * F.asin(chord / 2) * (1 + 1e-6) + 1e-8
    return places.join(smallest, place, "left").withColumn("within", F.least("within", diagonal)).drop("level")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows spread by their keys over as many tasks as the session has shuffle partitions.

    Adaptive execution sizes tasks by the bytes they read, so it would put small rows that
    grow into many pairs into one task; it leaves a given number as it is.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _pairs_in_reach(places: DataFrame, stations: DataFrame, base_radius: float = BASE_RADIUS_MILES, nearest: int | None = None) -> DataFrame:
    """Every place (``q_lat, q_lng, q_radius`` and any further columns) with each station in its radius, and ``dist``.

    With ``nearest``, farther stations than that many may be left out.  A place looks
    into the cubes that its radius can reach.  The places around a busy cube
    are dealt into ``PARTS`` tasks.
    """
    axes = "xyz"
    places = places.withColumn("within", F.col("q_radius"))
    if nearest is not None:
        places = _within_nearest(places, stations, nearest, base_radius)
    arc = F.least(F.col("within") / F.lit(2.0 * SPHERE_RADIUS_MILES), F.lit(math.pi / 2))
    # squared chord of the radius; the margin leaves pairs at the edge to the exact distance
    reach = F.pow(F.lit(2.0) * F.sin(arc), 2) * (1 + 1e-9) + 1e-15
    level = _level_of_radius("within", base_radius)
    places = places.withColumns({"level": level, "reach": reach} | {f"q_{a}": v for a, v in zip(axes, unit_vector("q_lat", "q_lng"))})
    edge = _level_edge_col(F.col("level"), base_radius)
    probes = with_neighbour_cells(places.withColumn("edge", edge), "q_lat", "q_lng", F.col("edge"))
    low = {a: F.col(f"cell.{a}") * F.col("edge") - F.col(f"q_{a}") for a in axes}
    gap = sum(F.pow(F.greatest(d, -d - F.col("edge"), F.lit(0.0)), 2) for d in low.values())
    probes = probes.where(gap <= F.col("reach")).drop("edge")
    probes = probes.withColumn("part", F.pmod(F.hash("q_lat", "q_lng", "q_radius"), F.lit(PARTS)))
    probes = _dealt(probes, "level", "cell", "part")

    cells = (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumns({f"s_{a}": v for a, v in zip(axes, unit_vector("latitude", "longitude"))})
        .withColumn("level", F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(MAX_LEVEL))))
        .join(F.broadcast(places.select("level").distinct()), "level", "left_semi")
        .withColumn("cell", grid_cell("latitude", "longitude", edge))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    )
    chord = sum((F.col(f"q_{a}") - F.col(f"s_{a}")) * (F.col(f"q_{a}") - F.col(f"s_{a}")) for a in axes)
    # without the hint the places may be broadcast, and all pairs arise in the few tasks that read stations
    near = probes.join(cells.hint("shuffle_hash"), ["level", "cell", "part"]).where(chord <= F.col("reach"))
    found = near.withColumn("dist", great_circle_distance("q_lat", "q_lng", "latitude", "longitude")).where("dist <= within")
    return found.drop("level", "cell", "part", "reach", "within", *(f"{side}_{a}" for side in "qs" for a in axes))


def _located(requests: DataFrame, radius_col: str, *columns: str) -> DataFrame:
    """Searches that can find a station, with their place as ``q_lat, q_lng, q_radius``."""
    place = {"q_lat": "latitude", "q_lng": "longitude", "q_radius": radius_col}
    found = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col(radius_col) >= 0))
    return found.select(*columns, *(F.col(c).alias(name) for name, c in place.items()))


def stations_within_radius(
    requests: DataFrame,
    stations: DataFrame,
    radius_col: str = "radius",
    base_radius: float = BASE_RADIUS_MILES,
    keep: tuple[str, ...] = (),
    position: str = "position",
    ranks: tuple[int, int] | None = None,
) -> DataFrame:
    """Every (request, station) pair with ``dist <= radius``, inclusive.

    ``requests`` carries ``request_id, latitude, longitude`` and the radius
    column; ``stations`` carries ``station_id, latitude, longitude`` and any
    further columns, which are passed through, as are the request columns
    named in ``keep``.  The column ``position`` numbers a request's stations 1..N by
    (dist rounded to 9 places, station_id): rounding makes near-ties order the same in
    any engine.  ``ranks`` names the first and last position wanted, all by default.

    Distances and positions are found once per distinct place and radius.  The stations
    of a place then travel as one array to the searches that share it, a busy place's in
    ``SHARES`` parts, so pairs are neither sorted nor shuffled search by search.

    The grid's cube edge doubles or halves per level, and a search probes the finest
    level that covers its radius, so no search is capped or dropped.  Stations are placed
    only on the levels some search uses (a broadcast semi-join with a row per level).  A
    null coordinate on either side matches nothing.
    """
    place = ["q_lat", "q_lng", "q_radius"]
    req = _located(requests, radius_col, "request_id", *keep).withColumn("share", F.pmod(F.hash("request_id"), F.lit(SHARES)))
    shares = req.select(*place, "share").distinct()
    pairs = _pairs_in_reach(distinct_places(shares), stations, base_radius, None if ranks is None else ranks[1])
    order = F.struct(F.round("dist", 9).alias("rounded"), "station_id", "dist", *(c for c in stations.columns if c != "station_id"))
    nearest_first = F.sort_array(F.collect_list(order))
    if ranks is not None:
        nearest_first = F.slice(nearest_first, ranks[0], ranks[1] - ranks[0] + 1)
    found = _dealt(pairs, *place).groupBy(*place).agg(nearest_first.alias("found"))
    handed = req.join(_dealt(shares.join(found, place), *place, "share"), [*place, "share"])
    first = 1 if ranks is None else ranks[0]
    out = handed.select("request_id", *keep, F.posexplode("found").alias("at", "s"))
    return out.select("request_id", *keep, (F.col("at") + first).alias(position), "s.dist", *(f"s.{c}" for c in stations.columns))


def totals_within_radius(requests: DataFrame, stations: DataFrame, **totals: Column) -> DataFrame:
    """Every request with aggregates of the stations in its ``radius``, null when there are none.

    They are computed once per distinct place, where the pairs arise, so no pair is shuffled.
    """
    place = {"q_lat": "latitude", "q_lng": "longitude", "q_radius": "radius"}
    found = _pairs_in_reach(_located(requests, "radius").distinct(), stations).groupBy(*place)
    found = found.agg(*(total.alias(name) for name, total in totals.items()))
    return requests.withColumns({name: F.col(c) for name, c in place.items()}).join(found, [*place], "left").drop(*place)


def searches_by_station(requests: DataFrame, stations: DataFrame, first: int | None = None) -> DataFrame:
    """Per station, how many requests have it in their ``radius`` (``n_searches``), and its ``mean_dist`` from them.

    With ``first``, a request counts only for that many nearest stations.
    """
    places = _located(requests, "radius").groupBy("q_lat", "q_lng", "q_radius").agg(F.count("*").alias("n"))
    pairs = _pairs_in_reach(places, stations.select("station_id", "latitude", "longitude"), nearest=first)
    if first is not None:
        order = Window.partitionBy("q_lat", "q_lng", "q_radius").orderBy(F.round("dist", 9), "station_id")
        pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= first)
    n = F.sum("n")
    return pairs.groupBy("station_id").agg(n.alias("n_searches"), (F.sum(F.col("dist") * F.col("n")) / n).alias("mean_dist"))


def days_asked_of_stations(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Each ``station_id`` and ``target_date`` once for which a request has the station in its ``radius``.

    Pairs are reduced where they arise: none is ranked, and they bring nothing else of the station.
    """
    places = _located(requests, "radius", "target_date").where("target_date is not null").distinct()
    return _pairs_in_reach(places, stations.select("station_id", "latitude", "longitude")).select("station_id", "target_date").distinct()


def with_position(pairs: DataFrame, name: str = "position", part: str = "request_id") -> DataFrame:
    """Number each request's rows 1..N by (dist rounded to 9 places, station_id).

    Rounding makes near-ties order the same in any engine; the station key
    breaks exact ties.
    """
    w = Window.partitionBy(part).orderBy(F.round("dist", 9), "station_id")
    return pairs.withColumn(name, F.row_number().over(w).cast("int"))


def page_of(ranked: DataFrame, page: int, per_page: int = PAGE_SIZE, rank_col: str = "station_rank") -> DataFrame:
    """Rows of one page of ranked stations; pages start at 1."""
    lo = (page - 1) * per_page + 1
    hi = page * per_page
    return ranked.where(F.col(rank_col).between(lo, hi)).withColumn(
        "page_position", (F.col(rank_col) - F.lit(lo - 1)).cast("int")
    )


def _station_cubes(located: DataFrame, edge: float, growth: int) -> list[DataFrame]:
    """The grid's cubes that hold stations, level by level from the finest up.

    Every cube has the corners of the box around its stations, and in ``above`` the
    cube of the next level that it is part of (its own on the last level, where the
    eight cubes around the centre cover the sphere).
    """
    axes = "xyz"
    corners = [F.min(f"low_{a}").alias(f"low_{a}") for a in axes] + [F.max(f"high_{a}").alias(f"high_{a}") for a in axes]
    places = dict(zip(axes, unit_vector("latitude", "longitude")))
    points = located.select(
        grid_cell("latitude", "longitude", edge).alias("cell"),
        *(place.alias(f"{end}_{a}") for a, place in places.items() for end in ("low", "high")),
    )
    levels = [points.groupBy("cell").agg(*corners)]
    while edge <= 1.0:
        larger = F.struct(*(F.floor(F.col(f"cell.{a}") / growth).alias(a) for a in axes))
        levels[-1] = levels[-1].withColumn("above", larger)
        levels.append(levels[-1].drop("cell").withColumnRenamed("above", "cell").groupBy("cell").agg(*corners))
        edge *= growth
    levels[-1] = levels[-1].withColumn("above", F.col("cell"))
    return levels


def _cubes_with_nearest(points: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The finest cubes that can hold the nearest station of each point.

    From the largest cubes down, a cube is opened only if its box comes as near to
    the point as the far corner of some other box.
    """
    octants = [(x, y, z) for x in (-1, 0) for y in (-1, 0) for z in (-1, 0)]
    start = F.array(*(F.struct(*(F.lit(v).cast("long").alias(a) for a, v in zip("xyz", octant))) for octant in octants))
    opened = points.select("q_lat", "q_lng", F.explode(start).alias("above"))
    place = dict(zip("xyz", unit_vector("q_lat", "q_lng")))
    nearest = sum(F.pow(F.greatest(F.col(f"low_{a}") - p, p - F.col(f"high_{a}"), F.lit(0.0)), 2) for a, p in place.items())
    farthest = sum(F.pow(F.greatest(p - F.col(f"low_{a}"), F.col(f"high_{a}") - p), 2) for a, p in place.items())
    for cubes in reversed(levels):
        found = opened.join(cubes, "above").groupBy("q_lat", "q_lng").agg(
            # the margin keeps stations that are equally far but for rounding
            (F.min(F.sqrt(farthest)) * (1 + 1e-9) + 1e-12).alias("limit"),
            F.collect_list(F.struct(F.sqrt(nearest).alias("nearest"), "cell")).alias("cubes"),
        )
        kept = F.filter("cubes", lambda cube: cube["nearest"] <= F.col("limit"))
        opened = found.select("q_lat", "q_lng", F.explode(kept).alias("cube")).select("q_lat", "q_lng", F.col("cube.cell").alias("above"))
    return opened.withColumnRenamed("above", "cell")


def nearest_station(
    points: DataFrame,
    stations: DataFrame,
    checkpoint,
    base_radius: float = BASE_RADIUS_MILES,
    growth: int = 8,
) -> DataFrame:
    """Nearest station at any distance for each distinct point (q_lat, q_lng).

    Points first look into the 27 cubes around them, whose edge is that of
    ``base_radius``; this settles every point with a station that near.  The others
    go down a hierarchy of cubes, each ``growth`` times as wide as those in it, and
    meet only the stations of cubes that can hold the nearest.  ``checkpoint`` is a
    callable that writes to reliable storage.  Ties go to the smaller (distance
    rounded to 9 places, station_id).
    """
    located = checkpoint(
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            "station_id", "latitude", "longitude"
        )
    )
    points = points.select("q_lat", "q_lng").where(F.col("q_lat").isNotNull() & F.col("q_lng").isNotNull()).distinct()
    edge = chord_for_distance(base_radius)
    in_cubes = located.withColumn("cell", grid_cell("latitude", "longitude", edge))
    dist = great_circle_distance("q_lat", "q_lng", "latitude", "longitude")

    def nearest_in(probes: DataFrame) -> DataFrame:
        met = probes.join(in_cubes, "cell").withColumn("dist", dist)
        best = F.min(F.struct(F.round("dist", 9).alias("rounded"), "station_id", "dist")).alias("best")
        return met.groupBy("q_lat", "q_lng").agg(best).select("q_lat", "q_lng", "best.station_id", "best.dist")

    reach = 2.0 * SPHERE_RADIUS_MILES * math.asin(min(edge / (2.0 * (1 + 1e-9)), 1.0))
    points = checkpoint(points)
    near = checkpoint(nearest_in(with_neighbour_cells(points, "q_lat", "q_lng", edge)).where(F.col("dist") <= F.lit(reach)))
    far = points.join(near, ["q_lat", "q_lng"], "left_anti")
    if far.isEmpty():
        return near
    return near.unionByName(nearest_in(_cubes_with_nearest(far, _station_cubes(located, edge, growth))))
