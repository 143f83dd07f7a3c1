"""Column expressions that decode delimited lines and JSON messages on the JVM side.

CSV fields follow the usual rules: `"` starts a quoted field when it is the field's first
character, a doubled `""` inside quotes is one quote, text after a closing quote is appended to
the field, and a quoted field that never closes runs to the end of the line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schema import CANONICAL_COLUMNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # Each field is preceded by the separator (one is prepended to the line), so every match
    # consumes at least one character and empty fields are never skipped.
    # Possessive repeats never step back, so a field of any length needs no stack.
    return f'{s}("(?:[^"]++|"")*+(?:"|$)[^{s}]*+|[^{s}]*+)'


def split_csv_raw(line, sep) -> Column:
    """Fields of a delimited line, still quoted, for a separator given as a column or a literal.

    The separator is `;` or `,`; any other value is treated as `,`.
    """
    line = _col(line)
    sep = F.lit(sep) if isinstance(sep, str) else sep

    def fields(s: str) -> Column:
        # Most lines have no quotes; cutting those at every separator takes a fraction of the time.
        return F.when(F.contains(line, F.lit('"')), F.regexp_extract_all(F.concat(F.lit(s), line), F.lit(_field_pattern(s)), 1)
                      ).otherwise(F.split(line, s, -1))

    return F.when(sep == F.lit(";"), fields(";")).otherwise(fields(","))


def unquote_csv(field) -> Column:
    """The value of one raw CSV field: outer quotes removed, doubled quotes collapsed."""
    field = _col(field)
    quoted = r'^"((?:[^"]++|"")*+)"?(.*)$'
    inner, tail = F.regexp_extract(field, quoted, 1), F.regexp_extract(field, quoted, 2)
    return F.when(
        field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), tail)
    ).otherwise(field)


def split_csv(line, sep) -> Column:
    """Unquoted field values of a delimited line as ``array<string>``."""
    return F.transform(split_csv_raw(line, sep), unquote_csv)


def header_separator(header_line) -> Column:
    """A file's separator: `;` when its header line holds one, else `,`."""
    return F.when(F.instr(_col(header_line), ";") > 0, F.lit(";")).otherwise(F.lit(","))


# ----------------------------------------------------------------------------------------------
# JSON messages
# ----------------------------------------------------------------------------------------------

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(value) -> Column:
    """True when the whole text is one valid JSON object (`{}` included); false for null, broken or other JSON.

    Spark's JSON functions stop reading at the end of the first value. As the first of two elements of an array of
    objects, the text is only valid if it is an object and nothing follows it.
    """
    framed = F.from_json(F.concat(F.lit("["), _col(value), F.lit(",{}]")), "array<struct<_: string>>", _STRICT)
    return F.coalesce((F.size(framed) == 2) & F.get(framed, F.lit(0)).isNotNull(), F.lit(False))


def json_fields_as_text(df: DataFrame, keep: Sequence[str] = (), keys: Sequence[str] = CANONICAL_COLUMNS, value: str = "value",
                        number_suffix: str | None = None) -> DataFrame:
    """The columns ``keep`` and each key of the JSON objects in ``value`` as text: strings decoded, numbers exactly as written.

    Spark's JSON reader re-renders numbers with a fraction or exponent (`48.8501200` becomes `48.85012`), so the text of
    such a value is taken from the message itself, if it is the field's own value and not that of an equally named
    key inside another field. An absent key or null is null. With ``number_suffix``, one trailing copy of it is removed from
    numbers only (`930.0` -> `930` for `.0`).
    """
    # Parsed in a projection of its own, so that one parse serves all fields.
    parsed = df.select(*keep, F.col(value).alias("_json"), F.from_json(value, ", ".join(f"`{k}` string" for k in keys)).alias("_fields"))

    def text_of(key: str) -> Column:
        read = F.col("_fields").getField(key)
        written = F.regexp_extract("_json", rf'[{{,]\s*"{re.escape(key)}"\s*:\s*({_JSON_NUMBER})\s*[,}}]', 1)
        same = written.try_cast("double") == read.try_cast("double")
        number = F.regexp_replace(written, re.escape(number_suffix) + "$", "") if number_suffix else written
        return F.when(read.rlike("^-?[0-9][0-9.E-]*[.E]") & same, number).otherwise(read).alias(key)

    return parsed.select(*keep, *map(text_of, keys))


def json_object_of_text(columns) -> Column:
    """One JSON object per row holding each column as a JSON string, nulls written out as null."""
    return F.to_json(F.struct(*[_col(c) for c in columns]), {"ignoreNullFields": "false"})
