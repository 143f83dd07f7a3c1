"""The accident message topic: publishing rows as JSON messages and reading them back.

With Kafka connection options the topic is a Kafka topic (``kafka.bootstrap.servers`` and
friends, passed through unchanged). Without them the topic is a folder of Parquet files holding
the same columns a Kafka source yields (topic, msg_partition, msg_offset, msg_ts, value), which
is also how a captured topic is delivered for replay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import json_object_of_text
from roadlens.schema import CANONICAL_COLUMNS, MESSAGE_SCHEMA

TOPIC = "accidents"


def to_messages(rows: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS,
                carry: Sequence[str] = ()) -> DataFrame:
    """One keyless JSON object per row holding ``columns`` as text, nulls written out as null."""
    return rows.select(*carry, json_object_of_text(columns).alias("value"))


def publish(messages: DataFrame, topic: str = TOPIC, path: str | None = None,
            kafka_options: Mapping[str, str] | None = None) -> None:
    """Publish messages and return once every one is written (delivered, for Kafka).

    Extra columns besides ``value`` travel as Kafka headers, or as columns of the topic folder.
    """
    extra = [c for c in messages.columns if c != "value"]
    if kafka_options:
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                            for c in extra])
        (messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"), headers.alias("headers"))
         .write.format("kafka").options(**kafka_options).option("topic", topic)
         .option("includeHeaders", "true").save())
        return
    if path is None:
        raise ValueError("either a topic folder path or Kafka options are needed")
    (messages.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.localtimestamp().alias("msg_ts"),
        F.col("value"),
        *extra)
     .write.mode("append").parquet(path))


def read_topic(spark: SparkSession, path: str | None = None, file_filter: str | None = None,
               kafka_options: Mapping[str, str] | None = None, topic: str = TOPIC) -> DataFrame:
    """The whole topic as a batch DataFrame with the message columns."""
    if kafka_options:
        return _from_kafka(spark.read.format("kafka")
                           .option("minPartitions", str(spark.sparkContext.defaultParallelism))
                           .options(**kafka_options)
                           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, file_filter: str | None = None,
                      kafka_options: Mapping[str, str] | None = None, topic: str = TOPIC,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from the earliest offset (or every file of the topic folder)."""
    if kafka_options:
        # minPartitions splits offset ranges so decoding uses every core, with no shuffle.
        reader = (spark.readStream.format("kafka")
                  .option("minPartitions", str(spark.sparkContext.defaultParallelism))
                  .options(**kafka_options)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"), F.col("value").cast("string").alias("value"))
