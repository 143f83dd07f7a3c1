"""Table profiling: shape, missing values, numeric and categorical summaries.

Per-column statistics are computed in a single aggregate over the table (one scan), then turned
into one row per column on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.functions import NULL_TOKENS
from roadlens.operators.quantiles import summarize


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count, the number of columns and their names in stored order."""
    cols = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), cols.alias("columns"))


def _rows_from_struct_array(one_row: DataFrame, structs) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_counts(df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Missing values per column: null, or for text columns one of ``null_tokens``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, StringType) and null_tokens:
            missing = missing | F.col(f.name).isin(*null_tokens)
        aggs.append(F.count_if(missing).alias(f"_m{len(aggs)}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i + 1}").alias("n_missing"),
                 F.col("_rows").alias("n_rows"))
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_from_struct_array(one, structs)


def describe_numeric(df: DataFrame, columns: Sequence[str] = ("lat", "long", "hour", "an", "mois", "jour"),
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per numeric column.

    NaN is treated as missing. Quartiles are exact and interpolate between closest ranks like
    pandas (1, 2, 3, 4 give 1.75, 2.5, 3.25); they come from ``summarize``, which never gathers
    a column's values in one task.
    """
    def moments(x):
        return [F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"), F.max(x).alias("max")]

    stats = summarize(df, columns, probabilities, extra=moments)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    qnames = ["q25", "q50", "q75"] if len(probabilities) == 3 else [f"q{j}" for j in range(len(probabilities))]
    # Both sides hold one row per described column.
    out = names.join(stats, "column_name", "left").orderBy("_pos")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "column_name", n.alias("count"), "mean", F.when(n >= 2, F.col("std")).alias("std"), "min",
        *[F.col(f"q{j}").alias(q) for j, q in enumerate(qnames)], "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] = (
        "dep", "gps", "com", "hrmn", "lum", "agg", "int", "atm", "col", "adr")) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smaller) and its frequency.

    Nulls are excluded; a column with no values gets count 0 and null top/freq.
    """
    spark = df.sparkSession
    long_form = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("_r")).select("_r.*").where(F.col("value").isNotNull())
    counts = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("_top"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    # Both sides hold one row per described column.
    out = names.join(per_col, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.v").alias("top"),
        (-F.col("_top.neg_n")).cast("bigint").alias("freq"),
    )
