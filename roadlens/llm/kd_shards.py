"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The whole table starts as one cell. Each pass splits every cell that still stands for several shards:
along its widest metadata dimension, at the weighted median of bytes, found from a histogram summed
over all tasks; documents in the histogram bin that holds the median are told apart by a second
histogram over a seeded hash. Equal texts form one group with their joint weight and stay together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.frames import ranked
from roadlens.runtime import saved

BINS = 4096
SEED = 11
# A tree of at most this many cells is broadcast to tasks; a larger one is joined.
BROADCAST_CELLS = 100_000


def text_code(name: str) -> Column:
    """A text dimension as the number its first six bytes spell, which keeps their sort order."""
    start = F.hex(F.substring(F.col(name).cast("string").cast("binary"), 1, 6))
    return F.conv(F.rpad(start, 12, "0"), 16, 10).cast("double")


def _first_at_least(bins: DataFrame, goal: str) -> DataFrame:
    """Per cell, the first bin at which the running weight reaches ``goal``, and the weight before it."""
    run = Window.partitionBy("cell").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    reached = bins.withColumn("upto", F.sum("weight").over(run)).where(F.col("upto") >= F.col(goal))
    return reached.groupBy("cell").agg(F.min(F.struct("bin", (F.col("upto") - F.col("weight")).alias("before"),
                                                      "weight")).alias("cut"))


def split_cells(groups: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """Split groups (``weight``, ``at``: array of coordinates, ``tie``: 0 to 1) into ``shards`` cells.

    Adds ``cell``, the number of the shard. Coordinates are compared by their share of the whole
    table's range. Passes: the logarithm of ``shards``.
    """
    hint = F.broadcast if shards <= BROADCAST_CELLS else (lambda df: df)
    rows = groups.withColumn("cell", F.lit(0)).withColumn("leaves", F.lit(shards))
    most = shards
    while most > 1:
        bounds = (rows.where("leaves > 1").groupBy("cell", "leaves")
                  .agg(F.sum("weight").alias("total"),
                       F.array(*[F.min(F.col("at")[i]) for i in range(dimensions)]).alias("low"),
                       F.array(*[F.max(F.col("at")[i]) for i in range(dimensions)]).alias("high"))
                  .withColumn("wide", F.zip_with("high", "low", lambda h, x: h - x))
                  .withColumn("axis", F.array_position("wide", F.array_max("wide")).cast("int"))
                  .select("cell", "axis", F.element_at("low", F.col("axis")).alias("from"),
                          F.array_max("wide").alias("width"),
                          (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal")))
        bounds = saved(bounds, "cells")
        place = F.element_at("at", F.col("axis")) - F.col("from")
        placed = (rows.join(hint(bounds), "cell")
                  .withColumn("bin", F.when(F.col("width") > 0,
                                            F.least(F.floor(place / F.col("width") * BINS), F.lit(BINS - 1)))
                              .otherwise(F.lit(0)).cast("int"))
                  .withColumn("tie_bin", F.floor(F.col("tie") * BINS).cast("int")))
        medians = saved(_first_at_least(placed.groupBy("cell", "goal", "bin").agg(F.sum("weight").alias("weight")), "goal"),
                        "medians")
        inside = (placed.join(hint(medians), "cell").where("bin = cut.bin")
                  .groupBy("cell", (F.col("goal") - F.col("cut.before")).alias("goal"), F.col("tie_bin").alias("bin"))
                  .agg(F.sum("weight").alias("weight")))
        # The bin that crosses the goal goes to the side that ends nearer to it.
        ties = saved(_first_at_least(inside, "goal").join(inside.select("cell", "goal").distinct(), "cell")
                     .select("cell", F.when(F.col("goal") - F.col("cut.before") > F.col("cut.weight") / 2,
                                            F.col("cut.bin") + 1).otherwise(F.col("cut.bin")).alias("tie_cut")), "ties")
        cuts = medians.join(ties, "cell").select("cell", F.col("cut.bin").alias("bin_cut"), "tie_cut")
        left = (F.col("bin") < F.col("bin_cut")) | ((F.col("bin") == F.col("bin_cut")) & (F.col("tie_bin") < F.col("tie_cut")))
        half = F.floor(F.col("leaves") / 2).cast("int")
        split = (placed.join(hint(cuts), "cell")
                 .select(*groups.columns, F.when(left, F.col("cell")).otherwise(F.col("cell") + half).alias("cell"),
                         F.when(left, half).otherwise(F.col("leaves") - half).alias("leaves")))
        rows = saved(split.unionByName(rows.where("leaves = 1")), "cells")
        most = (most + 1) // 2
    return rows.drop("leaves")


def shard_documents(docs: DataFrame, dimensions: Mapping[str, Column], shards: int | None = None,
                    target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards, or to as many as bring them to about ``target_bytes``.

    ``dimensions`` are numeric columns of the documents; nulls count as the smallest value. Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1; a null text has 1), ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... in each shard, in a seeded shuffle). Equal texts share a shard, so a text
    repeated beyond a shard's bytes makes that shard larger. Every row gets a place, repeated ones too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("sha"),
                             F.array(*[F.col(c) if isinstance(c, str) else c.cast("double") for c in dimensions.values()])
                             .alias("raw")), "shard-sizes")
    n = len(dimensions)
    span = rows.agg(F.sum("size"), *[f(F.col("raw")[i]) for i in range(n) for f in (F.min, F.max)]).first()
    if shards is None:
        shards = max(1, -(-(span[0] or 0) // target_bytes))
    at = [F.coalesce((F.col("raw")[i] - F.lit(span[1 + 2 * i] or 0.0))
                     / F.lit(((span[2 + 2 * i] or 0.0) - (span[1 + 2 * i] or 0.0)) or 1.0), F.lit(0.0)) for i in range(n)]
    groups = (rows.select("sha", "size", *[a.alias(f"at{i}") for i, a in enumerate(at)])
              .groupBy("sha").agg(F.sum("size").alias("weight"), *[F.min(f"at{i}").alias(f"at{i}") for i in range(n)])
              .select("sha", "weight", F.array(*[f"at{i}" for i in range(n)]).alias("at"),
                      (F.pmod(F.xxhash64(F.lit(SEED), "sha"), F.lit(1 << 30)) / F.lit(1 << 30)).alias("tie")))
    cells = split_cells(saved(groups, "text-groups"), n, shards)
    placed = saved(rows.drop("raw").join(cells.select("sha", F.col("cell").alias("shard")), "sha"), "shards")
    return (ranked(placed, ["shard"], F.xxhash64(F.lit(SEED), "doc_id"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - 1).alias("slot")))
