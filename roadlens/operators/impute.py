"""Missing-value imputation: group means, group modes, global fallbacks and fixed markers.

The steps are order-sensitive and run as:

1. coordinates take their department's mean (a null department is a group of its own);
2. remaining coordinates take the global mean computed *after* step 1;
3. the territory code takes its department's mode (null is a candidate; null departments skip);
4. remaining codes take the global mode computed after step 3, else ``Unknown``;
5. address and commune take fixed markers;
6. the department itself takes its global mode last, so steps 1 and 3 saw the original key.

All statistics derive from one small aggregate per ``(dep, gps)`` pair, so the rows are scanned
once for statistics and once to apply them. The global figures "after a step" are computed from
that aggregate in closed form (a department filled with its mean contributes ``n * mean``) instead
of re-aggregating the filled rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.relational import lookup_left_join, mode_from_counts

ADDRESS_MARKER = "adresse_inconnue"
COMMUNE_MARKER = "00000"
UNKNOWN = "Unknown"


def imputation_stats(df: DataFrame, by: str = "dep", code: str = "gps",
                     coords: Sequence[str] = ("lat", "long")) -> DataFrame:
    """One row per ``(by, code)`` pair: row count and per-coordinate sum and count of values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in coords:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"c_{c}")]
    return df.groupBy(by, code).agg(*aggs)


def coordinate_lookup(stats: DataFrame, by: str = "dep",
                      coords: Sequence[str] = ("lat", "long")) -> DataFrame:
    """Per group: mean of each coordinate, and the global mean after group filling (same on all rows)."""
    per = stats.groupBy(by).agg(
        F.sum("n").alias("n"),
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in coords],
        *[F.sum(f"c_{c}").alias(f"c_{c}") for c in coords],
    )
    for c in coords:
        per = per.withColumn(f"mean_{c}", F.when(F.col(f"c_{c}") > 0, F.col(f"s_{c}") / F.col(f"c_{c}")))
    # After step 1 a group with values holds n rows averaging its mean; a group without stays null.
    glob = per.agg(*[
        (F.sum(F.col("n") * F.col(f"mean_{c}")) / F.sum(F.when(F.col(f"mean_{c}").isNotNull(), F.col("n"))))
        .alias(f"global_{c}")
        for c in coords
    ])
    return per.select(by, *[f"mean_{c}" for c in coords]).crossJoin(glob)


def code_lookup(stats: DataFrame, by: str = "dep", code: str = "gps",
                default: str = UNKNOWN) -> DataFrame:
    """Per group: the group's mode of ``code`` (null for a null group) and the global fallback."""
    counts = stats.select(by, code, "n")
    group_modes = (mode_from_counts(counts.where(F.col(by).isNotNull()), [by], code)
                   .select(by, F.col(code).alias(f"mode_{code}")))
    groups = counts.select(by).distinct()
    per = groups.join(group_modes, by, "left")
    # Global mode after step 3: null codes of a non-null group now count under the group's mode.
    after = (counts.join(group_modes, by, "left")
             .withColumn("_v", F.when(F.col(code).isNull() & F.col(by).isNotNull(), F.col(f"mode_{code}"))
                         .otherwise(F.col(code)))
             .groupBy(F.col("_v").alias(code)).agg(F.sum("n").alias("n")))
    top = mode_from_counts(after, [], code)
    fallback = top.select(F.coalesce(F.nullif(F.col(code), F.lit("")), F.lit(default)).alias(f"global_{code}"))
    return per.crossJoin(F.broadcast(fallback))


def key_fallback(stats: DataFrame, by: str = "dep", default: str = UNKNOWN) -> DataFrame:
    """One row: the global mode of the grouping key itself, ``Unknown`` when null or empty."""
    counts = stats.groupBy(by).agg(F.sum("n").alias("n"))
    top = mode_from_counts(counts, [], by)
    return top.select(F.coalesce(F.nullif(F.col(by), F.lit("")), F.lit(default)).alias(f"fill_{by}"))


def impute_coordinates(df: DataFrame, coords: Sequence[str] = ("lat", "long"),
                       by: str = "dep") -> DataFrame:
    """Fill null coordinates with the group mean, then with the global mean taken after that fill.

    Non-null values never change; a coordinate with no value anywhere stays null.
    """
    stats = _coord_stats(df, by, coords)
    lk = coordinate_lookup(stats, by, coords)
    out = lookup_left_join(df, lk, by, null_safe=True)
    for c in coords:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"mean_{c}"), F.col(f"global_{c}")))
    return out.drop(*[f"mean_{c}" for c in coords], *[f"global_{c}" for c in coords])


def _coord_stats(df: DataFrame, by: str, coords: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in coords:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"c_{c}")]
    return df.groupBy(by).agg(*aggs)


def impute_code(df: DataFrame, code: str = "gps", by: str = "dep", default: str = UNKNOWN) -> DataFrame:
    """Fill a null code with its group's mode, then the global mode after that, else ``default``.

    Null is a mode candidate: a group whose mode is null fills nothing. Rows of a null group are
    left to the global fallback.
    """
    stats = df.groupBy(by, code).agg(F.count(F.lit(1)).alias("n"))
    lk = code_lookup(stats, by, code, default)
    out = lookup_left_join(df, lk, by, null_safe=True)
    out = out.withColumn(code, F.coalesce(F.col(code), F.col(f"mode_{code}"), F.col(f"global_{code}")))
    return out.drop(f"mode_{code}", f"global_{code}")


def fill_constants(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Replace nulls with fixed markers; empty strings are kept as they are."""
    mapping = dict(mapping or {"adr": ADDRESS_MARKER, "com": COMMUNE_MARKER})
    return df.fillna(mapping)


def impute_key(df: DataFrame, key: str = "dep", default: str = UNKNOWN) -> DataFrame:
    """Fill a null key with its own global mode (null a candidate), ``default`` if null or empty."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    fill = key_fallback(counts, key, default)
    out = df.crossJoin(F.broadcast(fill))
    return out.withColumn(key, F.coalesce(F.col(key), F.col(f"fill_{key}"))).drop(f"fill_{key}")


def impute_all(df: DataFrame, by: str = "dep", code: str = "gps",
               coords: Sequence[str] = ("lat", "long"),
               constants: Mapping[str, str] | None = None, default: str = UNKNOWN) -> DataFrame:
    """Run the six imputation steps in order with one statistics pass and one lookup join."""
    stats = imputation_stats(df, by, code, coords).persist()
    lk = _combined_lookup(stats, by, code, coords, default)
    out = lookup_left_join(df, lk, by, null_safe=True)
    for c in coords:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"mean_{c}"), F.col(f"global_{c}")))
    out = out.withColumn(code, F.coalesce(F.col(code), F.col(f"mode_{code}"), F.col(f"global_{code}")))
    out = fill_constants(out, constants)
    out = out.withColumn(by, F.coalesce(F.col(by), F.col(f"fill_{by}")))
    return out.drop(*[f"mean_{c}" for c in coords], *[f"global_{c}" for c in coords],
                    f"mode_{code}", f"global_{code}", f"fill_{by}")


def _best(count: F.Column, value: F.Column) -> F.Column:
    # Most rows first, smaller value next, null last: the smallest such struct is the mode.
    return F.min(F.struct((-count).alias("neg_n"), value.isNull().alias("is_null"), value.alias("v")))


def _combined_lookup(stats: DataFrame, by: str, code: str, coords: Sequence[str],
                     default: str) -> DataFrame:
    """Everything the six steps need, keyed by group: a handful of aggregates over ``stats``.

    ``stats`` has one row per (group, code); the per-group table below has one row per group,
    and the global fallbacks are one row, so every step after the first is over small tables.
    """
    per = stats.groupBy(by).agg(
        F.sum("n").alias("n"),
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in coords],
        *[F.sum(f"c_{c}").alias(f"c_{c}") for c in coords],
        _best(F.col("n"), F.col(code)).alias("_mode"))
    for c in coords:
        per = per.withColumn(f"mean_{c}", F.when(F.col(f"c_{c}") > 0, F.col(f"s_{c}") / F.col(f"c_{c}")))
    # A null group fills nothing from its own mode.
    per = per.withColumn(f"mode_{code}", F.when(F.col(by).isNotNull(), F.col("_mode.v")))
    # Global figures after group filling: means weigh each filled group by its rows; the key's
    # own mode is taken before any filling.
    glob = per.agg(
        *[(F.sum(F.col("n") * F.col(f"mean_{c}"))
           / F.sum(F.when(F.col(f"mean_{c}").isNotNull(), F.col("n")))).alias(f"global_{c}") for c in coords],
        _best(F.col("n"), F.col(by)).alias("_key"))
    glob = glob.select(*[f"global_{c}" for c in coords],
                       F.coalesce(F.nullif(F.col("_key.v"), F.lit("")), F.lit(default)).alias(f"fill_{by}"))
    # Code counts after step 3: a null code of a non-null group counts under that group's mode.
    modes = per.select(F.col(by).alias("_g"), f"mode_{code}")
    after = (stats.join(modes, stats[by].eqNullSafe(modes["_g"]), "left")
             .select(F.when(F.col(code).isNull() & F.col(by).isNotNull(), F.col(f"mode_{code}"))
                     .otherwise(F.col(code)).alias("_v"), "n")
             .groupBy("_v").agg(F.sum("n").alias("n"))
             .agg(_best(F.col("n"), F.col("_v")).alias("_top")))
    fallback = after.select(F.coalesce(F.nullif(F.col("_top.v"), F.lit("")), F.lit(default))
                            .alias(f"global_{code}"))
    return (per.select(by, *[f"mean_{c}" for c in coords], f"mode_{code}")
            .crossJoin(F.broadcast(glob)).crossJoin(F.broadcast(fallback)))
