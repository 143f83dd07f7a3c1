"""Yearly source files, given as text lines, parsed into one cleaned table.

Source files differ by year: `,` or `;` separators, reordered or missing columns, an extra empty
column, quoted fields. Each file's dialect is read from its own header (line 1), so files are
aligned by column **name**; a single multi-file CSV read would align by position and silently swap
columns. Parsing runs on the JVM (regular expressions), line by line, so a file's lines spread over
all tasks; only the one-row-per-file header table is broadcast, after its size was checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import header_separator, split_csv, split_csv_raw, unquote_csv
from roadlens.runtime import bounded_broadcast
from roadlens.schema import CANONICAL_COLUMNS

# Lines per block when numbering rows: bounds the rows one task sorts to find a position.
ORDINAL_BLOCK = 100_000


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: separator chosen from the header, header names unquoted, their count."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", header_separator("line").alias("separator"), "line")
            .select("file_name", "separator", split_csv("line", F.col("separator")).alias("header"))
            .withColumn("n_columns", F.size("header").cast("int")))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their file's dialect and their fields.

    Columns: file_name, line_no, line, separator, header, fields (still quoted), n_fields, n_expected,
    well_formed (field count equals the header's).
    """
    headers = bounded_broadcast(file_headers(lines))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_name")
    # Fields stay quoted here; only the fields a job selects are unquoted, one by one.
    return (joined
            .withColumn("fields", split_csv_raw("line", F.col("separator")))
            .withColumn("n_fields", F.size("fields").cast("int"))
            .withColumnRenamed("n_columns", "n_expected")
            .withColumn("well_formed", F.col("n_fields") == F.col("n_expected")))


def _value_or_null(raw: F.Column) -> F.Column:
    # An empty field, quoted or not, is null; only quoted fields pay for unquoting.
    return F.when(~raw.isin("", '""'), unquote_csv(raw))


def _raw_field(fields, pos) -> F.Column:
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def align_by_name(parsed: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS,
                  first_field: str | None = None) -> DataFrame:
    """Well-formed lines as the canonical columns, found by header name (case-sensitive).

    A column absent from a file is null; an empty field is null; other text is kept exactly.
    With ``first_field``, the line's first field by position, unquoted (empty stays empty), is
    kept under that name too. One expression reads every field of the line in turn: one expression per column
    would make the generated code too large for the JIT to compile, which takes several times as long.
    """
    good = parsed.where("well_formed")
    place = F.transform(F.array(*map(F.lit, columns)), lambda c: F.array_position("header", c).cast("int"))
    values = F.transform(place, lambda p: _value_or_null(_raw_field(F.col("fields"), p)))
    keep = [unquote_csv(F.col("fields")[0]).alias(first_field)] if first_field else []
    return (good.select(values.alias("_values"), "file_name", "line_no", *keep)
            .select(*[F.col("_values")[i].alias(c) for i, c in enumerate(columns)], "file_name", "line_no", *([first_field] if first_field else [])))


def align_by_position(parsed: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Files with more columns than ``columns``: the first fields renamed by position, the rest dropped."""
    good = parsed.where(F.col("well_formed") & (F.col("n_expected") > len(columns)))
    picked = good.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(columns)], "file_name", "line_no")
    return picked.select(*[_value_or_null(F.col(c)).alias(c) for c in columns], "file_name", "line_no")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines whose field count differs from their header's, with the reason."""
    bad = parsed.where(~F.col("well_formed"))
    reason = F.when(F.col("n_fields") > F.col("n_expected"), F.lit("too_many_fields")).otherwise(
        F.lit("too_few_fields"))
    return bad.select("file_name", "line_no", "line", "n_fields", "n_expected", reason.alias("reason"))


def file_dialects(lines: DataFrame) -> DataFrame:
    """Per file: separator, header names in order, their count, and the non-empty data lines."""
    counts = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")))
    return (file_headers(lines).join(counts, "file_name", "left")
            .select("file_name", "separator", "n_columns", "header",
                    F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines")))


def union_columns(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Columns of all files appended by name, in first-seen order over files sorted by name.

    Columns: column_name, position (1-based first appearance), n_files (files holding it),
    data_rows (well-formed lines of those files).
    """
    parsed = parsed if parsed is not None else parsed_lines(lines)
    good = parsed.where("well_formed").groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    names = file_headers(lines).select("file_name", F.posexplode("header").alias("pos", "column_name"))
    per_file = (names.groupBy("column_name", "file_name").agg(F.min("pos").alias("pos"))
                .join(good, "file_name", "left"))
    per_name = per_file.groupBy("column_name").agg(
        F.min(F.struct("file_name", "pos")).alias("_first"),
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("data_rows"))
    # One row per distinct column name: a small table, ranked in one partition.
    rank = F.row_number().over(Window.orderBy(F.col("_first.file_name"), F.col("_first.pos")))
    return per_name.select("column_name", rank.cast("int").alias("position"), "n_files", "data_rows")


def with_ordinal(rows: DataFrame, order: Sequence[str] = ("file_name", "line_no"),
                 block: int = ORDINAL_BLOCK) -> DataFrame:
    """Add ``_ordinal``, the 0-based position of each row in ``order`` (a distributed row number).

    Rows are counted per (file, block of line numbers); running totals over that small table give
    each block's first position, and a window numbers rows within a block only. No task ever
    holds more than one block, and no single partition sees the whole table.
    """
    file_col, line_col = order
    blocked = rows.withColumn("_block", F.floor(F.col(line_col) / F.lit(block)))
    sizes = blocked.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_size"))
    start = F.sum("_size").over(Window.orderBy(file_col, "_block")
                                .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("_start", F.coalesce(start, F.lit(0))).drop("_size")
    numbered = blocked.join(bounded_broadcast(starts), [file_col, "_block"])
    within = F.row_number().over(Window.partitionBy(file_col, "_block").orderBy(line_col)) - 1
    return numbered.withColumn("_ordinal", F.col("_start") + within).drop("_block", "_start")


def drop_row_at(rows: DataFrame, position: int, first_field: str = "first_field") -> tuple[DataFrame, DataFrame]:
    """Split off the row at 0-based ``position`` in (file_name, line_no) order.

    Returns ``(removed, remaining)``: ``removed`` has file_name, line_no and the ``first_field``
    column as ``first_field`` (no row when the position is past the end); ``remaining`` is every
    other row, without that column.
    """
    if position < 0:
        raise ValueError("position must be non-negative")
    numbered = with_ordinal(rows)
    removed = numbered.where(F.col("_ordinal") == F.lit(position)).select(
        "file_name", "line_no", F.col(first_field).alias("first_field"))
    remaining = numbered.where(F.col("_ordinal") != F.lit(position)).drop("_ordinal")
    if first_field not in CANONICAL_COLUMNS:
        remaining = remaining.drop(first_field)
    return removed, remaining


# Reading lines with the CSV reader lets Spark decode the files' charset; a separator and quote
# character that never occur in text make every line a single field.
_LINE_OPTIONS = {
    "sep": "\u0001", "quote": "\u0000", "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "header": "false", "multiLine": "false", "mode": "PERMISSIVE",
}


def read_source_files(spark, paths, encoding: str = "ISO-8859-1") -> DataFrame:
    """Yearly source files (any glob or list of paths) as ``(file_name, line_no, line)`` rows.

    Files are read split by split across the cluster. A line's number is its 1-based position
    among the file's non-empty lines: rows are counted per (file, split), running totals over that
    small table give each split's first number, and a window numbers rows within one split only.
    ``file_name`` is the file's base name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (spark.read.options(**_LINE_OPTIONS).option("encoding", encoding)
           .schema("line string").csv(paths)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.coalesce(F.col("line"), F.lit("")).alias("line")))
    sizes = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = raw.join(bounded_broadcast(starts), ["_path", "_split"])
    within = F.row_number().over(Window.partitionBy("_path", "_split").orderBy("_seq"))
    return numbered.select(
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        (F.col("_start") + within).cast("long").alias("line_no"),
        "line")
