"""Relational building blocks: modes, lookups joined back to rows, global stats, top-k.

Aggregations group first (Spark combines map-side, so a hot key such as one department holding a
third of the rows is reduced to one partial row per task before the shuffle) and only then join
the small result back to the rows. A window partitioned by a skewed key would instead send every
row of that key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.runtime import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def mode_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                     count_col: str = "n") -> DataFrame:
    """Pick, per key, the value with the most rows from a ``(keys, value, n)`` count table.

    Null counts as a candidate value; ties go to the smaller value, null losing ties. Returns
    ``keys + [value, count_col]``.
    """
    keys = list(keys)
    # The smallest (-n, is-null, value) is the most frequent value, smaller text first, null last:
    # a plain aggregate, combined map-side, with no sort of the groups.
    best = F.min(F.struct(
        (-F.col(count_col)).alias("neg_n"),
        F.col(value).isNull().alias("is_null"),
        F.col(value).alias("v"),
    )).alias("_best")
    grouped = counts.groupBy(*keys) if keys else counts.groupBy()
    out = grouped.agg(best).where(F.col("_best").isNotNull())
    return out.select(*keys, F.col("_best.v").alias(value), (-F.col("_best.neg_n")).alias(count_col))


def group_mode(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Most frequent ``value`` per key (null a candidate), with its count: ``keys, value, n``."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return mode_from_counts(counts, keys, value)


def lookup_left_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                     null_safe: bool = False,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Many-to-one left join of a small lookup back onto rows; row count is preserved.

    The lookup is broadcast only after its size was checked. With ``null_safe`` a null key matches
    the lookup's null key (a null group of its own); otherwise null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lk = lookup
    for k in keys:
        lk = lk.withColumnRenamed(k, f"_lk_{k}")
    lk = bounded_broadcast(lk, max_broadcast_rows)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(lk[f"_lk_{k}"]) if null_safe else df[k] == lk[f"_lk_{k}"]
        cond = c if cond is None else cond & c
    joined = df.join(lk, cond, "left")
    return joined.drop(*[f"_lk_{k}" for k in keys])


def global_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the ungrouped mean of each column, nulls ignored (null when a column has none)."""
    return df.agg(*[F.avg(c).alias(c) for c in columns])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Make a one-row table of global statistics available on every row (a broadcast of one row).

    ``one_row`` must come from an ungrouped aggregate, which always has exactly one row.
    """
    return df.crossJoin(F.broadcast(one_row))


def ranked_top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; Spark keeps only k rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                           rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with a 1-based rank within the group.

    Meant for aggregated input (one row per group and item), so a group is never all raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name: duplicates kept, absent columns null, first-seen column order."""
    if not frames:
        raise ValueError("nothing to append")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
