"""Raw landed rows: every field stored as text, with the landing step's null tokens.

``read_raw_clean`` is the entry point of every raw-table job: it replaces the text `nan` and
`None` with real nulls in every text column. ``read_raw_typed`` also parses numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.functions import parse_int, parse_number, without_null_tokens
from roadlens.schema import CANONICAL_COLUMNS, RAW_SCHEMA
from roadlens.sources.tables import read_table

TYPED_INTS = ("an", "mois", "jour")
TYPED_DOUBLES = ("lat", "long")


def clean_null_tokens(df: DataFrame) -> DataFrame:
    """Turn the null tokens into nulls in every text column; other columns are unchanged."""
    return df.select(*[
        without_null_tokens(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column cast to text, so batches with differently inferred types share one schema."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, tables_dir: str, name: str = "raw_accidents") -> DataFrame:
    """The raw table as stored, read with its fixed schema."""
    return read_table(spark, tables_dir, name, RAW_SCHEMA)


def read_raw_clean(spark: SparkSession, tables_dir: str, name: str = "raw_accidents") -> DataFrame:
    """The raw table with null tokens as real nulls."""
    return clean_null_tokens(read_raw(spark, tables_dir, name))


def type_raw(df: DataFrame) -> DataFrame:
    """Typed view of cleaned raw rows: ``an``/``mois``/``jour`` int, ``lat``/``long`` double.

    Text that is not a plain decimal number becomes null; codes stay text so `01` and `2A` keep
    their form. ``batch_file`` is dropped.
    """
    cols = []
    for c in CANONICAL_COLUMNS:
        if c in TYPED_INTS:
            cols.append(parse_int(c).alias(c))
        elif c in TYPED_DOUBLES:
            cols.append(parse_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, F.col("year"))


def read_raw_typed(spark: SparkSession, tables_dir: str, name: str = "raw_accidents") -> DataFrame:
    """Raw rows with null tokens removed and numeric fields typed, one row per raw row."""
    return type_raw(read_raw_clean(spark, tables_dir, name))
