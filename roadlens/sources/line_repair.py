"""Recovers source lines that an unquoted separator broke into too many fields.

Neighbouring fields are joined again until each column of the header has one that fits it. Free text takes anything, other
columns only what their kind allows, so mostly one way is left. A line with several stays set aside: guessing would put
values into wrong columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import unquote_csv
from roadlens.schema import CANONICAL_COLUMNS

FREE_TEXT = "adr"
_INTEGER = r"-?[0-9]+"
_CODE = "[0-9A-Z]+"
# What a column's field may look like, besides empty. Any other canonical column is an integer; columns of no known name are empty.
COLUMN_PATTERNS = {
    "lat": r"-?[0-9]+([.,][0-9]+)?", "long": r"-?[0-9]+([.,][0-9]+)?", "hrmn": "[0-9]+(:[0-9]+)?", "com": _CODE, "dep": _CODE, "gps": "[A-Z]",
}
_PATTERNS = {c: re.compile(COLUMN_PATTERNS.get(c, _INTEGER)) for c in CANONICAL_COLUMNS if c != FREE_TEXT}
# Fields that one value of these columns can have been broken into: a decimal comma is the only separator inside them.
_MOST_PARTS = {"lat": 2, "long": 2}


def _fits(column: str, text: str) -> bool:
    return not text or (column in _PATTERNS and _PATTERNS[column].fullmatch(text) is not None)


def rejoined(fields: Sequence[str], header: Sequence[str], separator: str) -> list[str] | None:
    """One field per header column, if exactly one way of joining neighbours fits; else None.

    ``ways[i]`` counts, capped at two, how the columns so far can take the first ``i`` fields, and remembers where the last one began.
    """
    spare = len(fields) - len(header)
    ways: dict[int, int] = {0: 1}
    began: list[dict[int, int]] = []
    for done, column in enumerate(header):
        after: dict[int, int] = {}
        start_of: dict[int, int] = {}

        def reach(start: int, end: int, n: int) -> None:
            after[end] = min(2, after.get(end, 0) + n)
            start_of[end] = start

        if column == FREE_TEXT:
            total = 0
            for end in range(done + 1, done + 2 + spare):
                # Any earlier position may be the start: counts add up from one end to the next.
                total = min(2, total + ways.get(end - 1, 0))
                if ways.get(end - 1):
                    latest = end - 1
                if total:
                    reach(latest, end, total)
        else:
            for start, n in ways.items():
                for end in range(start + 1, min(start + _MOST_PARTS.get(column, 1), done + 1 + spare) + 1):
                    if _fits(column, separator.join(fields[start:end])):
                        reach(start, end, n)
        ways = after
        began.append(start_of)
    if ways.get(len(fields)) != 1:
        return None
    out, end = [], len(fields)
    for start_of in reversed(began):
        out.append(separator.join(fields[start_of[end]:end]))
        end = start_of[end]
    return out[::-1]


def repaired_lines(parsed: DataFrame) -> DataFrame:
    """Lines with too many fields that can be repaired in exactly one way, as the cleaned table's rows.

    ``parsed`` comes from ``parsed_lines``. Empty fields and columns absent from a file are null; other text is kept exactly, spaces
    around the separator included.
    """
    @F.pandas_udf("array<string>")
    def join_fields(fields: pd.Series, header: pd.Series, separator: pd.Series) -> pd.Series:
        return pd.Series([rejoined(f, h, s) for f, h, s in zip(fields, header, separator)], dtype=object)

    broken = parsed.where(F.col("n_fields") > F.col("n_expected"))
    joined = (broken.select("file_name", "line_no", "header", F.transform("fields", unquote_csv).alias("fields"), "separator")
              .select("file_name", "line_no", "header", join_fields("fields", "header", "separator").alias("fields")).where("fields is not null"))

    def value(column: str) -> F.Column:
        at = F.array_position("header", column).cast("int")
        return F.nullif(F.when(at > 0, F.element_at("fields", at)), F.lit("")).alias(column)
    return joined.select(*map(value, CANONICAL_COLUMNS), "file_name", "line_no")
