"""Stateful reports maintained while the accident topic is consumed.

* ``start_running_counts``: a streaming aggregation whose state lives in the checkpoint, so a
  restart resumes the counts without counting a message twice.
* ``start_late_tracker``: per topic partition, in offset order, the messages about a year older
  than one already seen; running maxima are built per block of offsets, and per-partition
  totals are carried from batch to batch in small snapshots.
* ``start_latest_by_id``: upserts each micro-batch into an id-keyed table kept as runs of doubling
  size, so a batch rarely rewrites much of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import is_json_object
from roadlens.streaming.ingest import path_exists
from roadlens.streaming.landing import landing_fields, message_year


def decoded_with_year(stream: DataFrame) -> DataFrame:
    """Decodable messages with their landing-text fields and accident year (0 when unknown)."""
    return landing_fields(stream, ("msg_partition", "msg_offset", "msg_ts", "value")).withColumn("year", message_year("an"))


# ---- running counts ---------------------------------------------------------------------------

def start_running_counts(stream: DataFrame, output: str, checkpoint: str,
                         keys=("dep", "year"), available_now: bool = True) -> StreamingQuery:
    """Keep counts of decoded messages per ``keys``; each batch rewrites the small result table."""
    counts = decoded_with_year(stream).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    w = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---- late arrivals ----------------------------------------------------------------------------

LATE_STATE = "msg_partition int, max_year int, decoded long, late long, max_lag int"

# Offsets per block when ordering a partition's messages: bounds the rows one window task sorts.
LATE_BLOCK = 100_000


def late_arrivals(rows: DataFrame, prior: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Fold one batch of (msg_partition, msg_offset, year) into per-partition late-arrival totals.

    ``prior`` holds each partition's totals before the batch (``LATE_STATE``). A message with a
    year of at least 1 is late when an earlier message of its partition has a larger year. The
    running maximum is built in three bounded steps: the maximum per (partition, block of
    offsets); a running maximum over that small block table; a running maximum within each block.
    No task ever holds more than one block of one partition.
    """
    rows = rows.withColumn("year", F.coalesce(F.col("year"), F.lit(0)))
    blocked = rows.withColumn("_blk", F.floor(F.col("msg_offset") / F.lit(block)))
    per_block = blocked.groupBy("msg_partition", "_blk").agg(F.max("year").alias("_bmax"))
    before = Window.partitionBy("msg_partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = prior.select("msg_partition", F.col("max_year").alias("_pmax"))
    starts = (per_block.withColumn("_prev_blocks", F.max("_bmax").over(before))
              .join(prior_max, "msg_partition", "left")
              .select("msg_partition", "_blk", F.greatest("_prev_blocks", "_pmax").alias("_start")))
    within = Window.partitionBy("msg_partition", "_blk").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = (blocked.join(starts, ["msg_partition", "_blk"])
               .withColumn("_prev", F.greatest(F.max("year").over(within), F.col("_start"))))
    is_late = (F.col("year") >= 1) & (F.col("_prev") > F.col("year"))
    batch = flagged.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("_d"), F.count_if(is_late).alias("_l"),
        F.max(F.when(is_late, F.col("_prev") - F.col("year"))).alias("_g"),
        F.max("year").alias("_m"))
    both = prior.join(batch, "msg_partition", "full")
    return both.select(
        "msg_partition",
        F.greatest("max_year", "_m").cast("int").alias("max_year"),
        (F.coalesce("decoded", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("long").alias("decoded"),
        (F.coalesce("late", F.lit(0)) + F.coalesce("_l", F.lit(0))).cast("long").alias("late"),
        F.coalesce(F.greatest("max_lag", "_g"), F.lit(0)).cast("int").alias("max_lag"))


def _latest_snapshot(spark: SparkSession, output: str, before_batch: int) -> DataFrame:
    try:
        snaps = spark.read.schema(LATE_STATE + ", batch_id long").parquet(output)
    except Exception as err:  # no batch committed yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], LATE_STATE)
    # Two snapshots at most: those of the last two batches.
    snaps = snaps.where(F.col("batch_id") < before_batch)
    last = snaps.agg(F.max("batch_id").alias("_last"))
    return snaps.join(F.broadcast(last), snaps["batch_id"] == last["_last"]).select(
        "msg_partition", "max_year", "decoded", "late", "max_lag")


def start_late_tracker(stream: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Per partition: decoded messages, late ones, and the largest lag in years.

    Each micro-batch folds into the totals left by the batch before it and writes the new totals over those of the
    batch before that. Replaying a batch after a failure finds what it started from and rewrites the same snapshot.
    Offsets order a partition's messages, and later batches hold later offsets.
    """
    rows = decoded_with_year(stream).select("msg_partition", "msg_offset", "year")

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _latest_snapshot(spark, output, batch_id)
        state = (late_arrivals(batch, prior).withColumn("batch_id", F.lit(batch_id).cast("long"))
                 .withColumn("slot", F.lit(batch_id % 2)))
        (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(output))

    w = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_late_report(spark: SparkSession, output: str) -> DataFrame:
    """The current totals per partition: the latest snapshot the tracker wrote."""
    return _latest_snapshot(spark, output, 2 ** 62).select("msg_partition", "decoded", "late", "max_lag")


# ---- latest record per id -----------------------------------------------------------------------

LATEST_SCHEMA = "Num_Acc string, msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, value string"


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the latest publish time, ties by larger partition then larger offset."""
    best = F.max(F.struct("msg_ts", "msg_partition", "msg_offset", "value")).alias("_b")
    return rows.groupBy("Num_Acc").agg(best).select(
        "Num_Acc", "_b.msg_partition", "_b.msg_offset", "_b.msg_ts", "_b.value")


def start_latest_by_id(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into an id-keyed table at ``output`` (last message per id wins).

    The table is a few runs of doubling size. Every batch writes level 0, every second one merges that into level 1, every
    fourth one merges both into level 2, and so on. A row is thus rewritten about once per doubling of the number of batches,
    however many ids a batch touches. A run is only replaced once a larger one holds its rows, so readers miss nothing, and a
    batch replayed after a failure reads what it read before. Every checkpoint has runs of its own below ``output``.
    """
    rows = (decoded_with_year(stream).where(F.col("Num_Acc").isNotNull())
            .select("Num_Acc", "msg_partition", "msg_offset", "msg_ts", "value"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = f"{output}/consumer={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        # The runs below this level are full when the batch's number, counted from 1, is a multiple of 2 ** level.
        level = ((batch_id + 1) & -(batch_id + 1)).bit_length() - 1
        if level:
            batch = batch.unionByName(spark.read.schema(LATEST_SCHEMA).parquet(*[f"{runs}/level={i}" for i in range(level)]))
        latest_per_id(batch).write.mode("overwrite").parquet(f"{runs}/level={level}")

    w = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest_by_id(spark: SparkSession, output: str) -> DataFrame:
    """The current table: the latest row per id over all runs; empty while no message has arrived."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], LATEST_SCHEMA)
    return latest_per_id(spark.read.schema(LATEST_SCHEMA).parquet(output))
