"""Dashboard analytics over curated accidents: histograms, breakdowns, map cells, trends.

Each report is a grouped aggregate (combined map-side before the shuffle, so a hot department or
cell costs one partial row per task) optionally followed by a top-k over the small result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import accident_timestamp, finite_coordinates, grid_cell
from roadlens.operators.components import components
from roadlens.operators.relational import attach_one_row, ranked_top_k, ranked_top_k_per_group
from roadlens.runtime import saved


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def histogram(df: DataFrame, column: str, interval: int = 1, drop_null: bool = True) -> DataFrame:
    """Rows per fixed-width bucket ``floor(v / w) * w``; only non-empty buckets appear."""
    if interval < 1:
        raise ValueError("interval must be a positive integer")
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    bucket = (F.floor(F.col(column) / F.lit(interval)) * F.lit(interval)).cast("int")
    return src.groupBy(bucket.alias("bucket")).agg(_count())


def hour_histogram(curated: DataFrame, interval: int = 1) -> DataFrame:
    """Accidents per hour bucket; rows without an hour are left out."""
    return histogram(curated, "hour", interval, drop_null=True)


def year_histogram(curated: DataFrame, interval: int = 1) -> DataFrame:
    """Accidents per year bucket; the unknown year 0 is a bucket like any other."""
    return histogram(curated, "an", interval, drop_null=False)


def terms_breakdown(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with count and share of non-null rows.

    Ties go to the smaller value in byte order. Columns: rank, the value, n, share.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(_count())
    total = counts.agg(F.sum("n").alias("_total"))
    top = ranked_top_k(counts, k, [F.col("n").desc(), F.col(column).asc()])
    return (attach_one_row(top, total)
            .select("rank", column, "n", (F.col("n") / F.col("_total")).alias("share")))


def department_breakdown(curated: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent departments with count and share: the pie chart's data."""
    return terms_breakdown(curated, "dep", k)


def lighting_breakdown(curated: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent lighting codes with count and share."""
    return terms_breakdown(curated, "lum", k)


def _cells(df: DataFrame, cell_deg: float) -> DataFrame:
    return (df.where(finite_coordinates("lat", "long"))
              .withColumn("cell_lat", grid_cell("lat", cell_deg))
              .withColumn("cell_lon", grid_cell("long", cell_deg)))


def geo_heatmap(curated: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Accidents per square map cell of ``cell_deg`` degrees, over rows with usable coordinates."""
    return _cells(curated, cell_deg).groupBy("cell_lat", "cell_lon").agg(_count())


def hotspots(curated: DataFrame, cell_deg: float = 0.1, k: int = 20) -> DataFrame:
    """The ``k`` densest map cells, with their mean position; ties by cell_lat then cell_lon."""
    cells = _cells(curated, cell_deg).groupBy("cell_lat", "cell_lon").agg(
        _count(), F.avg("lat").alias("mean_lat"), F.avg("long").alias("mean_long"))
    top = ranked_top_k(cells, k, [F.col("n").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()])
    return top.select("rank", "cell_lat", "cell_lon", "n", "mean_lat", "mean_long")


def hotspots_by_year(curated: DataFrame, cell_deg: float = 0.1, k: int = 5) -> DataFrame:
    """The ``k`` densest cells within each year, to see whether hotspots move."""
    cells = _cells(curated, cell_deg).groupBy("an", "cell_lat", "cell_lon").agg(_count())
    top = ranked_top_k_per_group(
        cells, ["an"], k, [F.col("n").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()])
    return top.select("an", "rank", "cell_lat", "cell_lon", "n")


def department_hour_summary(curated: DataFrame) -> DataFrame:
    """Accidents per (department, hour) with their mean position; null hour is its own group."""
    return curated.groupBy("dep", "hour").agg(
        _count(), F.avg("lat").alias("mean_lat"), F.avg("long").alias("mean_long"))


def weekday_hour_profile(curated: DataFrame) -> DataFrame:
    """Accidents per ISO weekday (1 = Monday .. 7 = Sunday) and hour, over rows whose date and
    time form a real moment; the week-by-hour grid road-safety dashboards show."""
    ts = accident_timestamp("an", "mois", "jour", "hrmn")
    timed = curated.select(ts.alias("_ts")).where(F.col("_ts").isNotNull())
    return timed.groupBy((F.weekday("_ts") + 1).alias("weekday"), F.hour("_ts").alias("hour")).agg(_count())


def monthly_trend(curated: DataFrame) -> DataFrame:
    """Accidents per (year, month), months as stored."""
    return curated.groupBy("an", "mois").agg(_count())


def weather_lighting_crosstab(curated: DataFrame) -> DataFrame:
    """Accidents per (weather, lighting) pair present; nulls are groups of their own."""
    return curated.groupBy("atm", "lum").agg(_count())


def lighting_by_hour(curated: DataFrame) -> DataFrame:
    """Accidents per (hour, lighting) with the share of that hour's accidents."""
    counts = curated.groupBy("hour", "lum").agg(_count())
    # The window runs over the small aggregate, one partition per hour.
    per_hour = F.sum("n").over(Window.partitionBy("hour"))
    return counts.withColumn("share_of_hour", F.col("n") / per_hour)


def counts_by_hour(curated: DataFrame) -> DataFrame:
    """Accidents per hour of day, null hour as its own row."""
    return curated.groupBy("hour").agg(_count())


def yearly_department_change(curated: DataFrame) -> DataFrame:
    """Per (department, year): count, the previous year's count (0 if none) and the change."""
    counts = (curated.where(F.col("an").isNotNull() & (F.col("an") != 0))
              .groupBy("dep", "an").agg(_count()))
    prev = counts.select(F.col("dep").alias("_dep"), (F.col("an") + 1).alias("_an"),
                         F.col("n").alias("prev_n"))
    joined = counts.join(prev, counts["dep"].eqNullSafe(prev["_dep"]) & (counts["an"] == prev["_an"]), "left")
    return joined.select(
        "dep", "an", "n",
        F.coalesce(F.col("prev_n"), F.lit(0)).cast("bigint").alias("prev_n"),
        (F.col("n") - F.coalesce(F.col("prev_n"), F.lit(0))).cast("bigint").alias("change"))


def top_communes_per_department(curated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` communes with most accidents in each department; ties to the smaller code."""
    counts = curated.groupBy("dep", "com").agg(_count())
    top = ranked_top_k_per_group(counts, ["dep"], k, [F.col("n").desc(), F.col("com").asc()])
    return top.select("dep", "rank", "com", "n")


def table_preview(curated: DataFrame, n: int = 5,
                  columns=("Num_Acc", "an", "dep", "hrmn", "lat", "long")) -> DataFrame:
    """The first ``n`` rows in id order: the quick look users take at the table."""
    return curated.select(*columns).orderBy(F.col("Num_Acc").asc()).limit(n)


def select_key_columns(df: DataFrame, columns=("Num_Acc", "an", "mois", "jour", "hrmn",
                                               "lat", "long", "dep", "atm")) -> DataFrame:
    """Project the analysis columns; fail naming every missing column and the available ones."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)}; available columns: {', '.join(df.columns)}")
    return df.select(*columns)


def hotspot_zones(curated: DataFrame, cell_deg: float = 0.1, factor: float = 5.0) -> DataFrame:
    """Dense map cells joined into zones of neighbours, so a hotspot across cell borders is one.

    A cell is dense with at least ``factor`` times the mean count of all non-empty cells. Cells that share a
    side or a corner belong together, through chains of any length. Zones are ranked by their accidents, ties
    by their first cell. Rows are counted per cell first; all that follows works on cells.
    """
    cells = geo_heatmap(curated, cell_deg)
    dense = saved(attach_one_row(cells, cells.agg(F.avg("n").alias("_mean")))
                  .where(F.col("n") >= F.lit(factor) * F.col("_mean")).drop("_mean")
                  # One number per cell, in the order of latitude, then longitude.
                  .withColumn("cell", F.col("cell_lat") * F.lit(1 << 32) + F.col("cell_lon")), "dense-cells")
    steps = F.array(*[F.lit(up * (1 << 32) + right) for up in (-1, 0, 1) for right in (-1, 0, 1)])
    beside = dense.select("cell", F.explode(F.transform(steps, lambda s: F.col("cell") + s)).alias("near"))
    links = beside.join(dense.select(F.col("cell").alias("near")), "near")
    zoned = (dense.join(components(links, "cell", "near"), F.col("cell") == F.col("node"), "left")
             .withColumn("first", F.coalesce("component", "cell")))
    sizes = zoned.groupBy("first").agg(F.sum("n").alias("zone_n"))
    order = Window.orderBy(F.desc("zone_n"), "first")
    return (zoned.join(sizes.withColumn("zone", F.row_number().over(order)), "first")
            .select("cell_lat", "cell_lon", "n", "zone", "zone_n"))


def significant_hotspots(curated: DataFrame, cell_deg: float = 0.1, least_z: float = 1.96) -> DataFrame:
    """Map cells whose neighbourhood holds more accidents than chance explains, by the Getis-Ord Gi* score.

    A non-empty cell is compared, together with the non-empty ones of the eight around it, with all non-empty cells. ``z`` tells by how many
    standard deviations the neighbourhood's accidents exceed the mean; it is null where there is nothing to compare with: a single cell,
    a neighbourhood of all cells, or equal counts everywhere. Cells on either side of the 180th meridian are not neighbours.
    """
    cells = saved(geo_heatmap(curated, cell_deg), "map-cells")
    steps = F.array(*[F.struct(F.lit(up).alias("up"), F.lit(right).alias("right")) for up in (-1, 0, 1) for right in (-1, 0, 1)])
    # Every cell adds its count to the nine cells it belongs to; no cell looks up its neighbours.
    around = (cells.select("cell_lat", "cell_lon", "n", F.explode(steps).alias("s"))
              .groupBy((F.col("cell_lat") + F.col("s.up")).alias("cell_lat"), (F.col("cell_lon") + F.col("s.right")).alias("cell_lon"))
              .agg(F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_near")))
    totals = cells.agg(F.count(F.lit(1)).alias("_cells"), F.avg("n").alias("_mean"), F.stddev_pop("n").alias("_sd"),
                       (F.min("n") < F.max("n")).alias("_differ"))
    spread = F.col("_sd") * F.sqrt((F.col("_cells") * F.col("_k") - F.col("_k") * F.col("_k")) / (F.col("_cells") - 1))
    comparable = (F.col("_cells") > 1) & (F.col("_k") < F.col("_cells")) & F.col("_differ")
    scored = attach_one_row(cells.join(around, ["cell_lat", "cell_lon"]), totals)
    z = F.when(comparable, F.try_divide(F.col("_near") - F.col("_k") * F.col("_mean"), spread))
    return (scored.select("cell_lat", "cell_lon", "n", z.alias("z"))
            .withColumn("hotspot", F.coalesce(F.col("z") >= F.lit(float(least_z)), F.lit(False))))


def map_counts_by_zoom(curated: DataFrame, deepest: int = 12) -> DataFrame:
    """Accidents per tile of the square web map, for every zoom from 0 to ``deepest``.

    Accidents are counted once, in the finest tiles; each coarser zoom adds up four tiles of the one below it. Rows beyond the map's edge near
    the poles lie in its outermost tiles.
    """
    side, phi = 1 << deepest, F.radians("lat")
    across = (F.col("long") + 180) / 360
    # At the south pole the logarithm has no value; the tile is the last one.
    down = F.coalesce((1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / F.lit(math.pi)) / 2, F.lit(1.0))

    def tile(share: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(share * side))).cast("int")
    tiles = saved(curated.where(finite_coordinates("lat", "long")).groupBy(tile(across).alias("x"), tile(down).alias("y")).agg(_count()), "map-tiles")
    zooms = [tiles]
    for _ in range(deepest):
        finer = zooms[-1]
        zooms.append(finer.groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y")).agg(F.sum("n").alias("n")))
    levels = [t.select(F.lit(deepest - i).alias("zoom"), "x", "y", "n") for i, t in enumerate(zooms)]
    return reduce(DataFrame.union, reversed(levels))
