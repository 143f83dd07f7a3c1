"""DataFrame helpers the corpus operators share: null-safe joins, exact ranks and block pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.runtime import new_run_dir

# A run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def join_same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal or both-null ``keys``; keeps the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    on = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, on, how).drop(*[f"_r_{k}" for k in keys])


def ranked(rows: DataFrame, keys: Sequence[str], order: Column, rank: str = "rank") -> DataFrame:
    """Number the rows of every key 1, 2, ... without gaps, in a seeded shuffle of ``order``.

    ``order`` is a hash column. A key's rows are split by it into about the square root of their
    number of buckets, so neither a bucket nor the list of a key's buckets outgrows one task even
    if one key holds most rows. Rows with equal hashes are numbered in no particular order.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).agg(F.ceil(F.sqrt(F.count("*"))).cast("long").alias("_buckets"))
    split = (join_same(rows, sizes, keys).withColumn("_order", order)
             .withColumn("_bucket", F.pmod("_order", "_buckets")).drop("_buckets"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    return (join_same(split, starts, [*keys, "_bucket"])
            .withColumn(rank, F.col("_before") + F.row_number().over(inside))
            .drop("_order", "_bucket", "_before"))


def block_pairs(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Give every pair of a key's rows a task to meet in, with at most about 2 x ``block_rows`` rows.

    Adds the column ``task``. A key of up to ``block_rows`` rows is one task; a larger one is dealt
    into blocks and each block meets each other block in a task of their own.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (rows.join(sizes, key).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("task", F.xxhash64(F.col(key), F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other", "_blocks"))


class Generations:
    """A table that every round of a computation replaces.

    Each generation is written to the cluster's shared folder, so a lost executor costs only its own tasks. The
    generation before it, which this object wrote itself, is deleted once the new one is complete.
    """

    def __init__(self, spark: SparkSession, step: str):
        self._spark, self._step, self._latest = spark, step, None

    def save(self, df: DataFrame) -> DataFrame:
        before, self._latest = self._latest, new_run_dir(self._spark, self._step)
        df.write.parquet(self._latest)
        if before:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._latest)
