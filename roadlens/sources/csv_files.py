"""Writing and reading the cleaned table as Latin-1, `;`-separated CSV with a header.

Writer and reader share one set of options so values round-trip exactly: quotes are doubled,
leading and trailing spaces are kept (Spark's writer trims them by default), and null is written
as an empty field and read back as null. A character outside Latin-1 is written as `?`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, uri: str, options: dict | None = None) -> None:
    """Replace the CSV dataset at ``uri`` (a folder of part files) with ``df``."""
    opts = {**CSV_OPTIONS, **(options or {})}
    opts.pop("mode", None)
    df.write.mode("overwrite").options(**opts).csv(uri)


def read_csv_text(spark: SparkSession, uri: str, columns: Sequence[str],
                  typed: dict[str, T.DataType] | None = None, options: dict | None = None) -> DataFrame:
    """Read a CSV dataset written by ``write_csv``; every column text unless typed in ``typed``."""
    typed = typed or {}
    schema = T.StructType([T.StructField(c, typed.get(c, T.StringType())) for c in columns])
    opts = {**CSV_OPTIONS, **(options or {})}
    return spark.read.schema(schema).options(**opts).csv(uri)
