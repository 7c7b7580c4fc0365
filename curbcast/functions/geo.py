"""Great-circle distance and the grid cells used by the radius join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.config import SPHERE_RADIUS_MILES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_distance(lat1, lng1, lat2, lng2, radius: float = SPHERE_RADIUS_MILES) -> Column:
    """Distance between two points given in degrees, on a sphere of ``radius``.

    Haversine form: ``2 r asin(sqrt(h))`` with
    ``h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2)``, ``h`` capped at
    1.  Unlike the law of cosines it stays exact near zero, so a station at
    the destination has distance 0.  A null coordinate gives null.
    """
    la1 = F.radians(_col(lat1))
    la2 = F.radians(_col(lat2))
    dlat = la2 - la1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlng / 2), 2)
    # least() would turn a null h into 1; when() keeps it null.
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def unit_vector(lat, lng) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point on the sphere, from degrees."""
    la = F.radians(_col(lat))
    ln = F.radians(_col(lng))
    return F.cos(la) * F.cos(ln), F.cos(la) * F.sin(ln), F.sin(la)


def chord_for_distance(miles: float, radius: float = SPHERE_RADIUS_MILES) -> float:
    """Straight-line distance between unit vectors that lie ``miles`` apart.

    Used as the edge of the grid cubes: two points within ``miles`` of each
    other are then in the same or neighbouring cubes.  A small relative
    margin guards against rounding at the edge.
    """
    angle = max(miles, 0.0) / radius
    if angle >= math.pi:
        return 2.0 * (1 + 1e-9)
    return max(2.0 * math.sin(angle / 2.0) * (1 + 1e-9), 1e-12)


def _edge(edge) -> Column:
    return edge if isinstance(edge, Column) else F.lit(float(edge))


def grid_cell(lat, lng, edge) -> Column:
    """Cube of the fixed-radius grid that holds a point, as a struct (x, y, z).

    ``edge`` is a number or a Column (one edge per row).
    """
    edge = _edge(edge)
    x, y, z = unit_vector(lat, lng)
    return F.struct(
        F.floor(x / edge).alias("x"),
        F.floor(y / edge).alias("y"),
        F.floor(z / edge).alias("z"),
    )


NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def with_neighbour_cells(df, lat, lng, edge, out: str = "cell"):
    """One row per input row and each of the 27 cubes around its point's cube.

    The point's own cube is computed once per row, then the 27 constant
    offsets are exploded and added, which keeps the generated code small.
    """
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in NEIGHBOUR_OFFSETS]
    )
    tmp_cell, tmp_off = f"_{out}_own", f"_{out}_off"
    exploded = df.withColumn(tmp_cell, grid_cell(lat, lng, edge)).withColumn(tmp_off, F.explode(offsets))
    c, o = F.col(tmp_cell), F.col(tmp_off)
    return exploded.withColumn(
        out,
        F.struct((c.x + o.dx).alias("x"), (c.y + o.dy).alias("y"), (c.z + o.dz).alias("z")),
    ).drop(tmp_cell, tmp_off)
