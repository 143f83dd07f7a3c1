"""Loading one year's delivery into a curated table that is already there.

Only the folder of that year is rewritten. Its new rows take the one-hot slots that codes have in the stored table, so a code
means the same in every year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.curation import curated_year, filled_fields, typed_fields
from roadlens.runtime import bounded_broadcast, new_run_dir, saved
from roadlens.schema import CATEGORICAL_CODES, CURATED_COLUMNS
from roadlens.sources.curated import MAX_RECORDS_PER_FILE, read_curated


def stored_one_hot(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``<code>_ohe`` to ``rows``, as the same code has it in ``stored``; a missing or new code is all zeros."""
    slots = stored.agg(*[F.max(F.size(f"{c}_ohe")).alias(c) for c in CATEGORICAL_CODES]).first()
    for c in CATEGORICAL_CODES:
        known = stored.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_code")).agg(F.max(f"{c}_ohe").alias("_vector"))
        zeros = F.array_repeat(F.lit(0.0), max(slots[c] or 0, 0))
        rows = (rows.join(bounded_broadcast(known), F.col(c) == F.col("_code"), "left")
                .withColumn(f"{c}_ohe", F.coalesce("_vector", zeros)).drop("_code", "_vector"))
    return rows


def load_year(spark: SparkSession, landed: DataFrame, table: str, year: int) -> bool:
    """Replace the rows of ``year`` in the curated folder ``table`` with those of a delivery; tell whether it had any.

    ``landed`` holds raw text rows. Those of another or an unknown year are written to a run folder of their own and not loaded. The
    rest are curated among themselves. A department absent from the delivery keeps no row of that year; other years' files are not
    touched, and a delivery without rows of the year changes nothing. Loading a delivery again gives the same table.
    """
    own = curated_year(landed, 2000) == year
    landed.where(~own).write.parquet(f"{new_run_dir(spark, 'other-years')}/rows")
    typed = typed_fields(landed.where(own))
    # Complete before the old rows go: the one-hot slots are read from the table that is about to change.
    rows = saved(stored_one_hot(filled_fields(typed), read_curated(spark, table)).select(*CURATED_COLUMNS), "yearly-delivery")
    if rows.isEmpty():
        return False
    tasks = spark.sparkContext.defaultParallelism
    (rows.drop("an").hint("rebalance", tasks, "dep").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("dep").parquet(f"{table}/an={int(year)}"))
    return True
