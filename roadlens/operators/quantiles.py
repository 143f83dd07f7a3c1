"""Exact quantiles with linear interpolation, computed without gathering a column in one place.

Exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, which for a
continuous column over a very large table does not fit one task. Instead:

1. one aggregate over the table gives every column's count (and any other summary asked for) and
   approximate quantiles just below and just above every target rank (``percentile_approx``
   guarantees a rank error of at most ``n / accuracy``; a column of at most ``2 accuracy`` values
   is searched whole);
2. a second aggregate counts the values below each of these brackets;
3. only values inside a bracket, about ``12 n / accuracy`` of them, become rows and are counted;
   running totals over them give each value's ranks.

The first two return one row, whose size depends on the number of columns alone.

Ranks follow the closest-ranks interpolation rule: for probability ``p`` over ``n`` values the
position is ``h = p (n - 1)`` (0-based) and the quantile is ``v[k] + (h - k) (v[k+1] - v[k])``
with ``k = floor(h)``; so 1, 2, 3, 4 give 1.75, 2.5 and 3.25.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def _covers(rank: str) -> Column:
    # A group of equal values holds the 0-based ranks [_start, _end).
    return (F.col("_start") <= F.col(rank)) & (F.col(rank) < F.col("_end"))


def summarize(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
              extra: Callable[[Column], list[Column]] | None = None,
              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per column that has values: ``column_name``, ``n``, the ``extra`` aggregates of
    the values, and ``q0, q1, ...``, the exact quantiles at ``probabilities``. NaN is no value."""
    spark = df.sparkSession
    numbers = {c: F.col(c).cast("double") for c in columns}
    values = {c: F.when(~F.isnan(x), x) for c, x in numbers.items()}
    # The approximate value at fraction f lies within n / accuracy ranks of f n; a margin of
    # 5 / accuracy then leaves at least 4 n / accuracy >= 8 ranks of slack on each side once
    # n > 2 accuracy, enough to cover that error and the rounding of ranks.
    margin = 5.0 / accuracy
    fractions = F.array(*[F.lit(f) for p in probabilities for f in (max(0.0, p - margin), min(1.0, p + margin))])
    summaries = [F.struct(F.lit(c).alias("column_name"), F.count(x).alias("n"), *(extra(x) if extra else []),
                          F.percentile_approx(x, fractions, accuracy).alias("_b")) for c, x in values.items()]
    first = df.agg(F.array(*summaries).alias("_s")).select(F.inline("_s")).where("n > 0")
    rows = first.collect()
    first = spark.createDataFrame(rows, first.schema).drop("_b")

    whole = (float("-inf"), float("inf"))
    brackets = [(r["column_name"], j, p * (r["n"] - 1), r["n"] - 1,
                 *(whole if r["n"] <= 2 * accuracy else r["_b"][2 * j:2 * j + 2]))
                for r in rows for j, p in enumerate(probabilities)]
    if not brackets:
        return first.select("*", *[F.lit(None).cast("double").alias(f"q{j}") for j in range(len(probabilities))])
    below = df.agg(*[F.count_if(values[c] < lo) for c, _, _, _, lo, _ in brackets]).first()
    targets = spark.createDataFrame(
        [(c, j, h, int(h), min(int(h) + 1, last), n) for (c, j, h, last, _, _), n in zip(brackets, below)],
        "column_name string, j int, h double, k long, k1 long, below long")
    inside = F.array_compact(F.array(*[
        F.when(values[c].between(lo, hi), F.struct(F.lit(c).alias("column_name"), F.lit(j).alias("j"), values[c].alias("v")))
        for c, j, _, _, lo, hi in brackets]))
    groups = df.select(F.inline(inside)).groupBy("column_name", "j", "v").agg(F.count(F.lit(1)).alias("c"))
    run = Window.partitionBy("column_name", "j").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # One target per column and probability: a proven small size to broadcast.
    spans = (groups.withColumn("_upto", F.sum("c").over(run)).join(F.broadcast(targets), ["column_name", "j"])
             .withColumn("_end", F.col("below") + F.col("_upto"))
             .withColumn("_start", F.col("_end") - F.col("c")))
    at = spans.groupBy("column_name", "j", "h", "k").agg(
        F.max(F.when(_covers("k"), F.col("v"))).alias("vk"),
        F.max(F.when(_covers("k1"), F.col("v"))).alias("vk1"))
    q = F.col("vk") + (F.col("h") - F.col("k")) * (F.col("vk1") - F.col("vk"))
    wide = at.groupBy("column_name").agg(
        *[F.max(F.when(F.col("j") == j, q)).alias(f"q{j}") for j in range(len(probabilities))])
    return first.join(wide, "column_name", "left")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per (column_name, p) with the exact interpolated quantile ``q``."""
    s = summarize(df, columns, probabilities, accuracy=accuracy)
    return s.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col(f"q{j}").alias("q")) for j, p in enumerate(probabilities)
    ])).alias("_r")).select("column_name", "_r.*")
