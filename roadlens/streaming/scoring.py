"""Severity predictions for accidents while their messages arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import hour_of_day
from roadlens.operators.curation import typed_fields
from roadlens.operators.ml import predict_severity
from roadlens.streaming.ingest import path_exists
from roadlens.streaming.landing import land_messages

SCORED = ("msg_partition", "msg_offset", "Num_Acc")
SCORED_SCHEMA = "msg_partition int, msg_offset long, Num_Acc string, prediction int"


def scored_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """One prediction per message that is a JSON object, from its fields in curated form.

    Each message is judged alone, so neither order nor batches matter. A missing field is a value of its own to the model.
    """
    rows = typed_fields(land_messages(messages, SCORED[:2]), keep=SCORED[:2])
    return predict_severity(model, rows.withColumn("hour", hour_of_day("hrmn")), keep=SCORED)


def start_scoring(stream: DataFrame, model: PipelineModel, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write predictions to the Parquet folder ``output``. A restart goes on from the checkpoint and scores no message twice."""
    writer = scored_messages(stream, model).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """The predictions committed so far; none if no message was scored yet."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.schema(SCORED_SCHEMA).parquet(output)
