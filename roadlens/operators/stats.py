"""Pairwise statistics computed in one aggregate over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.runtime import saved


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return df.where(cond)


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair (col_a before col_b in ``columns``) over complete rows.

    Null when either column has zero variance or fewer than two rows remain.
    """
    rows = complete_rows(df, columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (a, b) in enumerate(pairs):
        aggs += [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c{i}"),
                 F.stddev_pop(F.col(a).cast("double")).alias(f"_sa{i}"),
                 F.stddev_pop(F.col(b).cast("double")).alias(f"_sb{i}")]
    one = rows.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col("_n") >= 2) & (F.col(f"_sa{i}") > 0) & (F.col(f"_sb{i}") > 0) & ~F.isnan(F.col(f"_c{i}"))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.when(ok, F.col(f"_c{i}")).alias("corr")))
    return one.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def categorical_association(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cramer's V of every pair of ``columns``: 0 without association, 1 if one column's value tells the other's.

    Returns ``col_a``, ``col_b``, ``n`` (rows where both have a value) and ``v``, null without rows or if a column has a single value.
    One scan counts the value pairs of all column pairs, combined before the shuffle; everything after works on those counts.
    """
    texts = [F.col(c).cast("string") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    each = F.array(*[F.struct(F.lit(p).alias("pair"), texts[i].alias("a"), texts[j].alias("b")) for p, (i, j) in enumerate(pairs)])
    cells = saved(rows.select(F.explode(each).alias("c")).select("c.*").where("a is not null and b is not null")
                  .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("o")), "contingency-tables")
    totals = cells.groupBy("pair").agg(F.sum("o").alias("n"), F.count_distinct("a").alias("values_a"), F.count_distinct("b").alias("values_b"))
    met = cells.join(F.broadcast(totals), "pair")
    for side in ("a", "b"):
        met = met.join(cells.groupBy("pair", side).agg(F.sum("o").alias(f"n_{side}")), ["pair", side])
    expected = F.col("n_a") * F.col("n_b") / F.col("n")
    # Value pairs that never occur add their expected number, which is what the others leave of n.
    chi2 = met.groupBy("pair").agg((F.sum((F.col("o") - expected) ** 2 / expected) + F.max("n") - F.sum(expected)).alias("chi2"))
    fewer = F.least("values_a", "values_b") - 1
    v = F.when(fewer > 0, F.least(F.lit(1.0), F.sqrt(F.greatest(F.lit(0.0), F.col("chi2")) / (F.col("n") * fewer))))
    names = rows.sparkSession.createDataFrame([(p, columns[i], columns[j]) for p, (i, j) in enumerate(pairs)], "pair int, col_a string, col_b string")
    found = totals.join(chi2, "pair").select("pair", "n", v.alias("v"))
    return F.broadcast(names).join(found, "pair", "left").select("col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), "v")
