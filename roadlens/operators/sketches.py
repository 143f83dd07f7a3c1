"""One-pass approximate statistics built on Spark's mergeable sketches.

Sketches are combined map-side and merged in the shuffle, so their cost does not grow with the
number of rows per group, and a hot group is as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hashed(column: str) -> F.Column:
    """The value as the sketches take it: they skip empty text, so every value gets a prefix."""
    return F.concat(F.lit("="), F.col(column).cast("string"))


def approx_distinct(df: DataFrame, column: str, lg_k: int = 16) -> DataFrame:
    """One row: an HLL estimate of distinct values of ``column`` and the exact row count.

    ``lg_k`` = 16 gives about 0.4% relative standard error.
    """
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed(column), lg_k)).cast("double").alias("distinct_ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_by_group(df: DataFrame, group: str, column: str, lg_k: int = 14,
                             alias: str = "distinct_communes") -> DataFrame:
    """Per group, an HLL estimate of distinct non-null values.

    The sketch keeps exact hash lists while a group is small, so groups with few distinct values
    are counted exactly; ``lg_k`` = 14 gives about 0.8% error beyond that.
    """
    return df.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_hashed(column), lg_k)), F.lit(0))
        .cast("double").alias(alias))


def approx_quantiles(df: DataFrame, group: str, columns: Sequence[str],
                     probabilities: Sequence[float] = (0.1, 0.5, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of each column (rank error about 1/accuracy of the count).

    Returned values are values of the data. NaN is left out; groups without any value of the
    first column are dropped.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs.append(F.percentile_approx(v, probs, accuracy).alias(f"_q_{c}"))
    out = df.groupBy(group).agg(*aggs).where(F.col(f"_q_{columns[0]}").isNotNull())
    cols = [F.col(group)]
    for c in columns:
        for i, p in enumerate(probabilities):
            cols.append(F.col(f"_q_{c}")[i].alias(f"{c}_p{int(round(p * 100)):02d}"))
    return out.select(*cols)


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.0125) -> DataFrame:
    """Values that hold at least ``report_share`` of the non-null rows, with their counts.

    A grouped count, combined in each task before the shuffle; the total comes from the counts.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (counts.join(F.broadcast(total), F.col("_n") >= F.lit(report_share) * F.col("_total"))
            .select(column, F.col("_n").cast("double").alias("est_n")))
