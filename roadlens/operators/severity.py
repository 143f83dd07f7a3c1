"""Severity labels joined to curated accidents: profiles and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FATAL = 4


def labelled(curated: DataFrame, severity: DataFrame, key: str = "Num_Acc") -> DataFrame:
    """Curated rows with a non-null severity label (labels are unique per id; repeats count)."""
    labels = severity.where(F.col("grav").isNotNull()).select(key, "grav")
    return curated.join(labels, key, "inner")


def severity_profile(rows: DataFrame, keys) -> DataFrame:
    """Labelled rows per group, mean severity and the share of fatal accidents."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.avg("grav").alias("mean_grav"),
        (F.count_if(F.col("grav") == FATAL) / F.count(F.lit(1))).alias("fatal_share"),
    )


def label_coverage(curated: DataFrame, severity: DataFrame, key: str = "Num_Acc") -> DataFrame:
    """Distinct curated ids by label state, plus labels that match no curated id (one row)."""
    ids = curated.select(key).distinct().withColumn("_cur", F.lit(True))
    labels = severity.select(key, "grav").withColumn("_lab", F.lit(True))
    both = ids.join(labels, key, "full")
    cur = F.col("_cur").isNotNull()
    lab = F.col("_lab").isNotNull()
    return both.agg(
        F.count_if(cur).alias("accidents"),
        F.count_if(cur & lab & F.col("grav").isNotNull()).alias("labelled"),
        F.count_if(cur & lab & F.col("grav").isNull()).alias("null_labels"),
        F.count_if(cur & ~lab).alias("unlabelled"),
        F.count_if(~cur & lab).alias("orphan_labels"),
    )
