"""The curated table: typed rows laid out in Parquet partitioned by year and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.runtime import bounded_broadcast, saved
from roadlens.schema import CURATED_COLUMNS, CURATED_PARTITION_KEYS, CURATED_SCHEMA

# Rows per output file; bounds file size whatever the partition's row count.
MAX_RECORDS_PER_FILE = 1_000_000
# Rows that one task sorts and writes, on average; bounds its memory whatever the table's size.
ROWS_PER_TASK = 200_000


def write_curated(df: DataFrame, uri: str, by=CURATED_PARTITION_KEYS,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE,
                  key_counts: DataFrame | None = None) -> None:
    """Replace the curated folder at ``uri`` with ``df``, partitioned by ``by`` (year, department).

    With ``key_counts`` (columns ``by`` and ``count``, cheap to get from the input's columns),
    files are sized from them: a key with ``c`` rows gets ``ceil(c / m)`` files, where ``m`` is what one
    task should hold and at most ``max_records_per_file``. Rows are spread over those by a hash of the
    row, each (key, file) group goes to one task, and the number of tasks follows the row count. A hot
    department is written by many tasks, a small one as a single file. An approximate count only
    changes file sizes, never the rows written.

    Without counts, a ``REBALANCE`` on the keys lets AQE split a hot department and merge small
    ones, with no extra pass over ``df``.
    """
    by = list(by)
    if key_counts is None:
        n = df.sparkSession.sparkContext.defaultParallelism
        (df.select(*CURATED_COLUMNS).hint("rebalance", n, *by)
           .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
           .partitionBy(*by).parquet(uri))
        return
    share = min(max_records_per_file, ROWS_PER_TASK)
    key_counts = saved(key_counts, "key-counts")
    files = key_counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in by],
        F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(share))).cast("int").alias("_files"))
    files = bounded_broadcast(files)
    rows = key_counts.agg(F.sum("count")).first()[0] or 0
    cond = None
    for k in by:
        c = df[k].eqNullSafe(files[f"_k_{k}"])
        cond = c if cond is None else cond & c
    salted = df.join(files, cond, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in CURATED_COLUMNS]), F.coalesce("_files", F.lit(1))))
    # Tasks follow the row count; a task may write several small files.
    n = max(df.sparkSession.sparkContext.defaultParallelism, -(-int(rows) // share))
    (salted.repartition(n, *[F.col(k) for k in by], F.col("_salt"))
       .select(*CURATED_COLUMNS)
       .write.mode("overwrite")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*by)
       .parquet(uri))


def key_counts(df: DataFrame, by=CURATED_PARTITION_KEYS) -> DataFrame:
    """Rows per partition key; on a table read this scans only the key columns."""
    return df.groupBy(*by).count()


def read_curated(spark: SparkSession, uri: str) -> DataFrame:
    """Read a curated folder with the fixed schema, so `dep` stays text (`01` never becomes 1)."""
    return spark.read.schema(CURATED_SCHEMA).parquet(uri).select(*CURATED_COLUMNS)


def scan_year(spark: SparkSession, uri: str, year: int = 2019) -> DataFrame:
    """Rows of one year from a partitioned curated folder; the filter prunes other partitions."""
    return read_curated(spark, uri).where(F.col("an") == F.lit(int(year)))
