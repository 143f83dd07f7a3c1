"""Structured Streaming ingest: topic -> decoded, normalised raw rows in Parquet by year.

Two queries share the source: landed rows go to a Parquet file sink partitioned by year, and
messages that cannot be decoded go to a quarantine folder instead of failing the ingest. The file
sink commits each micro-batch in its ``_spark_metadata`` log and the checkpoint records consumed
offsets, so a restart from the checkpoint adds no duplicate rows and readers only see committed
files. A full reload uses a fresh output folder *and* checkpoint together (see ``IngestPaths``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import is_json_object
from roadlens.schema import LANDED_SCHEMA
from roadlens.streaming.landing import land_messages, undecodable


@dataclass(frozen=True)
class IngestPaths:
    """Output and checkpoint folders of one ingest; a full reload takes a new ``root``."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def raw_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/raw"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/quarantine"


# So many tasks write one year's rows of each block of offsets: a small batch leaves few files, a large backlog has many writers.
WRITERS_PER_YEAR = 8
OFFSETS_PER_BLOCK = 1_000_000
ROWS_PER_FILE = 5_000_000


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk, instead of in the executors' memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def first_of_each_payload(messages: DataFrame) -> DataFrame:
    """One message per distinct JSON object, byte for byte, wherever in the topic its copies stand.

    On a stream the state holds a digest of every payload seen, for good: a retry may come at any distance, so no watermark
    lets go of one.
    """
    return (messages.where(is_json_object("value")).withColumn("_digest", F.unhex(F.sha2("value", 256)))
            .dropDuplicates(["_digest"]).drop("_digest"))


def start_ingest(stream: DataFrame, paths: IngestPaths, available_now: bool = True,
                 processing_time: str | None = None, once: bool = False) -> list[StreamingQuery]:
    """Start the landing and quarantine queries on a message stream.

    With ``available_now`` the queries consume everything present and stop (the drained-topic
    stop); otherwise they run on ``processing_time`` triggers until stopped. With ``once``, copies of a payload land once.
    """
    def trig(w):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=processing_time or "10 seconds")

    # Without this every task would write a file for each year it meets.
    landed = (land_messages(first_of_each_payload(stream) if once else stream, keep=["msg_offset"])
              .repartition("year", F.pmod(F.xxhash64("Num_Acc"), F.lit(WRITERS_PER_YEAR)),
                           F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK))
              .drop("msg_offset"))
    with state_on_disk(stream.sparkSession):
        q_raw = trig(landed.writeStream.format("parquet").partitionBy("year").option("maxRecordsPerFile", ROWS_PER_FILE)
                     .option("checkpointLocation", paths.raw_checkpoint)).start(paths.raw)
    q_bad = trig(undecodable(stream).writeStream.format("parquet")
                 .option("checkpointLocation", paths.quarantine_checkpoint)).start(paths.quarantine)
    return [q_raw, q_bad]


def run_ingest(stream: DataFrame, paths: IngestPaths, once: bool = False) -> None:
    """Consume the topic until drained and wait for both queries; an empty topic lands nothing."""
    queries = start_ingest(stream, paths, available_now=True, once=once)
    for q in queries:
        q.awaitTermination()


def path_exists(spark: SparkSession, uri: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_landed(spark: SparkSession, uri: str) -> DataFrame:
    """Committed landed rows (16 text fields and year); empty when nothing was landed."""
    if not path_exists(spark, uri):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(uri)


def read_quarantine(spark: SparkSession, uri: str) -> DataFrame:
    """Committed quarantined messages: msg_partition, msg_offset and value as received."""
    schema = "msg_partition int, msg_offset bigint, value string"
    if not path_exists(spark, uri):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(uri)

