"""Nearest points on the globe, exactly, without comparing every point with every other.

Positions become points of the unit sphere, inside a cube that is divided again and again into smaller cells. From the whole cube
down, each query keeps only cells that can still hold its nearest point: those no farther away than the farthest corner of some non-empty
cell. At the finest cells few points are left to measure. The poles and the 180th meridian need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import finite_coordinates
from roadlens.operators.curation import typed_fields
from roadlens.runtime import bounded_broadcast, saved

EARTH_KM = 6371.0
# Each level divides a cell's sides by four; the finest cells are some 50 m wide.
LEVELS, BITS = 9, 2
# Levels in one query plan: more would make its generated code too large to compile.
SAVED_EVERY = 3
AXES = ("x", "y", "z")
# Slack for rounding, in squared radii: a few metres.
SLACK = 1e-12


def _on_sphere(df: DataFrame) -> DataFrame:
    lat, long = F.radians("lat"), F.radians("long")
    return df.withColumns({"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)})


def great_circle_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Shortest way between two positions in degrees, over a sphere of the Earth's mean radius."""
    up, across = (F.sin(F.radians(b - a) / 2) ** 2 for a, b in ((lat, other_lat), (long, other_long)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across)))


def nearest_labels(queries: DataFrame, points: DataFrame, label: str) -> DataFrame:
    """For every distinct position (``lat``, ``long``) of ``queries``: ``label`` of the nearest point, and ``distance_km``.

    ``points`` has ``lat``, ``long`` and ``label``. At equal distance (to a micrometre) the smaller label wins. Positions must be
    finite. Without points there are no rows.
    """
    size = 1 << (LEVELS * BITS)

    def cell(axis: str) -> Column:
        return F.least(F.lit(size - 1), F.floor((F.col(axis) + 1) / 2 * size)).cast("int").alias(f"c{axis}")
    known = saved(_on_sphere(points.groupBy("lat", "long").agg(F.min(label).alias(label))).select("lat", "long", label, *map(cell, AXES)), "known-points")
    here = Window.partitionBy("lat", "long")
    left = _on_sphere(queries.select("lat", "long").distinct()).withColumns({f"p{a}": F.lit(0) for a in AXES})
    parents = [f"p{a}" for a in AXES]
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * BITS
        cells = known.select(*[F.shiftright(f"c{a}", shift).alias(f"c{a}") for a in AXES]).distinct()
        cells = cells.select("*", *[F.shiftright(f"c{a}", BITS).alias(f"p{a}") for a in AXES])
        near, far = F.lit(0.0), F.lit(0.0)
        for a in AXES:
            low = F.col(f"c{a}") * (2.0 * (1 << shift) / size) - 1
            high = low + 2.0 * (1 << shift) / size
            near = near + F.greatest(F.lit(0.0), low - F.col(a), F.col(a) - high) ** 2
            far = far + F.greatest(F.abs(F.col(a) - low), F.abs(F.col(a) - high)) ** 2
        left = (left.join(bounded_broadcast(cells), parents).withColumn("_near", near).withColumn("_reach", F.min(far).over(here))
                .where(F.col("_near") <= F.col("_reach") + SLACK)
                .select("lat", "long", *AXES, *[F.col(f"c{a}").alias(f"p{a}") for a in AXES]))
        if level % SAVED_EVERY == 0:
            left = saved(left, "nearest-cells")
    measured = left.select("lat", "long", *parents).join(
        known.select(F.col("lat").alias("_lat"), F.col("long").alias("_long"), label, *[F.col(f"c{a}").alias(f"p{a}") for a in AXES]), parents)
    km = great_circle_km(F.col("lat"), F.col("long"), F.col("_lat"), F.col("_long"))
    best = measured.groupBy("lat", "long").agg(F.min(F.struct(F.round(km, 9).alias("rounded"), F.col(label), km.alias("km"))).alias("b"))
    return best.select("lat", "long", F.col(f"b.{label}").alias(label), F.col("b.km").alias("distance_km"))


def department_from_position(raw: DataFrame) -> DataFrame:
    """Accidents with a usable position but no department, with the department of the nearest accident that has both."""
    placed = saved(typed_fields(raw).select("Num_Acc", "lat", "long", "dep"), "accident-places").where(finite_coordinates("lat", "long"))
    lost = placed.where("dep is null").drop("dep")
    return lost.join(nearest_labels(lost, placed.where("dep is not null"), "dep"), ["lat", "long"], "left").select(
        "Num_Acc", "lat", "long", "dep", "distance_km")
