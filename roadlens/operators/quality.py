"""Data-quality audits of raw landed rows and curated output.

Inputs are raw rows already passed through ``clean_null_tokens`` unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import finite_coordinates, parse_int, parse_number
from roadlens.operators.impute import ADDRESS_MARKER, COMMUNE_MARKER, UNKNOWN
from roadlens.operators.relational import mode_from_counts
from roadlens.schema import CANONICAL_COLUMNS


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def group_counts(df: DataFrame, keys=("dep", "gps")) -> DataFrame:
    """Rows per key combination, null a group of its own: the grouping behind mode imputation."""
    return df.groupBy(*keys).agg(_count())


def department_modes(raw: DataFrame, by: str = "dep", value: str = "gps") -> DataFrame:
    """Per department (null its own row): the mode of ``value`` with its count, and the row total."""
    counts = raw.groupBy(by, value).agg(_count())
    # Mode and total in one aggregate over the small count table (one scan of the rows).
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(value).isNull().alias("is_null"),
                          F.col(value).alias("v"))).alias("_best")
    per = counts.groupBy(by).agg(best, F.sum("n").alias("n_rows"))
    return per.select(by, F.col("_best.v").alias(f"mode_{value}"),
                      (-F.col("_best.neg_n")).alias("mode_count"), "n_rows")


def global_modes(raw: DataFrame, columns=("gps", "dep")) -> DataFrame:
    """The most frequent value (null a candidate) of each column over all rows, in one scan."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_c")
    counts = raw.select(cells).select("_c.*").groupBy("column_name", "value").agg(_count())
    return mode_from_counts(counts, ["column_name"], "value")


def department_coordinate_means(raw: DataFrame, by: str = "dep") -> DataFrame:
    """Mean and count of parsable coordinates per department, with the department's row count."""
    lat, lon = parse_number("lat"), parse_number("long")
    return raw.groupBy(by).agg(
        F.avg(lat).alias("mean_lat"), F.avg(lon).alias("mean_long"),
        F.count(lat).alias("n_lat"), F.count(lon).alias("n_long"), _count("n_rows"))


def valid_raw_row() -> F.Column:
    """A raw row fit for use: an id, a year of at least 1, coordinates that are in-range numbers."""
    lat, lon = parse_number("lat"), parse_number("long")
    return (F.col("Num_Acc").isNotNull() & (parse_number("an") >= 1)
            & lat.isNotNull() & lon.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def load_audit(raw: DataFrame, by: str = "batch_file") -> DataFrame:
    """Rows landed and rows passing validation per raw file, to see where bad data entered."""
    return raw.groupBy(by).agg(
        F.max("year").alias("year"), _count("rows"),
        F.count_if(valid_raw_row()).alias("valid_rows"))


def own_year() -> F.Column:
    """The year a raw row belongs to: its ``an`` as integer, 0 when that is missing or no number."""
    return F.coalesce(parse_int("an"), F.lit(0))


def year_directory_mismatch(raw: DataFrame) -> DataFrame:
    """Rows filed under a year directory other than their own year (unparsable year counts as 0)."""
    return (raw.withColumn("_an", own_year()).where(F.col("year") != F.col("_an"))
            .groupBy("year", F.col("_an").alias("an")).agg(_count("rows")))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per set of copies: the 16 fields as stored, their own ``year``, how many ``copies`` there are, and whether one of
    them is ``in_place``, filed under that year.

    Copies hold the same text in all 16 fields, null equal to null. They are counted before the shuffle, so a row landed
    very often costs no more than any other. Takes raw rows with their null tokens.
    """
    return (raw.withColumn("_own", own_year()).groupBy("_own", *CANONICAL_COLUMNS)
            .agg(_count("copies"), F.bool_or(F.col("year").eqNullSafe(F.col("_own"))).alias("in_place"))
            .select(*CANONICAL_COLUMNS, F.col("_own").alias("year"), "copies", "in_place"))


def duplicate_ids(raw: DataFrame, key: str = "Num_Acc", fields=CANONICAL_COLUMNS,
                  file_col: str = "batch_file") -> DataFrame:
    """Ids held by more than one row: copies, distinct contents (null equals null), distinct files."""
    content = F.struct(*[F.col(c) for c in fields])
    repeated = raw.groupBy(F.col(key).alias("_key")).count().where("count > 1")
    return (raw.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi").groupBy(key)
            .agg(_count("rows"), F.count_distinct(content).alias("versions"),
                 F.count_distinct(file_col).alias("files")))


def batch_sequence(file_col: str = "batch_file") -> F.Column:
    """The write sequence number N of a raw file named ``.../part-N.parquet``."""
    return F.regexp_extract(F.col(file_col), r"part-([0-9]+)", 1).try_cast("long")


def latest_version(raw: DataFrame, key: str = "Num_Acc", fields=CANONICAL_COLUMNS,
                   extra=("year", "batch_file")) -> DataFrame:
    """One row per id: the row from the file written last, as an id-keyed index would hold it.

    A single aggregate picks the maximum of (sequence, row); no window sorts an id's rows.
    """
    cols = [c for c in (*fields, *extra) if c != key]
    best = F.max(F.struct(batch_sequence().alias("_seq"), *[F.col(c) for c in cols])).alias("_b")
    return raw.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


SENTINELS = (
    ("adr", ADDRESS_MARKER), ("com", COMMUNE_MARKER), ("gps", UNKNOWN), ("dep", UNKNOWN),
    ("hrmn", "0000"), ("an", "0"), ("hour", None), ("lat", None), ("long", None),
)


def sentinel_report(curated: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """How many rows of each column hold curation's placeholder (``None`` meaning null)."""
    aggs = [_count("_rows")]
    for i, (c, marker) in enumerate(sentinels):
        hit = F.col(c).isNull() if marker is None else (F.col(c).cast("string") == F.lit(marker))
        aggs.append(F.count_if(hit).alias(f"_s{i}"))
    one = curated.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit("null" if m is None else m).alias("marker"),
                 F.col(f"_s{i}").alias("n"), F.col("_rows").alias("n_rows"))
        for i, (c, m) in enumerate(sentinels)
    ]
    return one.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def coordinate_problem() -> F.Column:
    """First matching reason a row would not become a search document, or ``valid``."""
    lat, lon = F.col("lat"), F.col("long")
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when(F.isnan(lat) | F.isnan(lon) | (F.abs(lat) == float("inf")) | (F.abs(lon) == float("inf")),
                  F.lit("not_finite"))
            .when(~finite_coordinates(lat, lon), F.lit("out_of_range"))
            .otherwise(F.lit("valid")))


def coordinate_validity_report(curated: DataFrame) -> DataFrame:
    """Rows per coordinate problem (missing, not finite, out of range) or valid."""
    return curated.groupBy(coordinate_problem().alias("reason")).agg(_count())
