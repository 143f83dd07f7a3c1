"""Decoding and normalising accident messages into raw text rows (shared by batch and stream).

A message value is a JSON object with the 16 canonical keys whose values may be strings or
numbers (types were inferred per producer chunk). Landing keeps every field as text:

* a JSON string as is, a number as written minus one trailing `.0` (`930.0` -> `930`);
* ``an``: null or unparseable -> `0`, else the number truncated as integer text (`5` stays `5`);
* ``hrmn``: null -> `0000`, else non-digits removed and left-padded to at least 4, never cut;
* ``com``: null -> `0000`, else left-padded to at least 4, never cut;
* ``year`` is ``an`` as int, the partition each row lands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import (
    is_json_object,
    json_fields_as_text,
    normalize_code,
    normalize_time,
    normalize_year,
)


def decoded(messages: DataFrame, keep=("msg_partition", "msg_offset")) -> DataFrame:
    """Messages that are JSON objects, as ``keep`` plus the 16 fields (numbers exactly as written)."""
    return json_fields_as_text(messages.where(is_json_object("value")), keep)


def landing_fields(messages: DataFrame, keep=()) -> DataFrame:
    """Messages that are JSON objects as ``keep`` and the 16 fields in landing text (numbers lose one trailing `.0`)."""
    return json_fields_as_text(messages.where(is_json_object("value")), keep, number_suffix=".0")


def normalize_landing(fields: DataFrame) -> DataFrame:
    """Apply the landing rules for ``an``, ``hrmn`` and ``com`` and add ``year``."""
    out = (fields.withColumn("an", normalize_year("an"))
           .withColumn("hrmn", normalize_time("hrmn"))
           .withColumn("com", normalize_code("com")))
    return out.withColumn("year", F.col("an").try_cast("int"))


def land_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Messages that are JSON objects as landed raw rows: 16 text fields and ``year``."""
    return normalize_landing(landing_fields(messages, keep))


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages that are null, not JSON, or JSON but not an object, with their position."""
    return (messages.where(~is_json_object("value"))
            .select("msg_partition", "msg_offset", "value"))


def message_year(an_text: str | F.Column = "an") -> F.Column:
    """The accident year from a message's landing text of ``an``: truncated toward zero, else 0."""
    return F.coalesce(normalize_year(an_text).try_cast("int"), F.lit(0))
