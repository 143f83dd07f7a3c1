"""Raw text rows brought to curated form: typed fields, one form per code, filled gaps, one-hot vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import hour_of_day, parse_int, parse_number, strip_float_suffix
from roadlens.operators import features, impute
from roadlens.schema import CATEGORICAL_CODES, CURATED_COLUMNS


def expand_year(an: F.Column, century: int | None) -> F.Column:
    """Two-digit source years (1 to 99) as ``century + an``; other years unchanged."""
    if century is None:
        return an
    return F.when((an >= 1) & (an < 100), an + F.lit(century)).otherwise(an)


# Source files up to this year write a department as its number and one more digit (`750`, `010`),
# Corsica's as 201 and 202 and overseas ones as later on (`971`).
LAST_LONG_DEPARTMENTS = 2008


def department(dep: F.Column, an: F.Column) -> F.Column:
    """A department code in one form for all years: `01`, `75`, `2A`, `971`."""
    code = F.trim(strip_float_suffix(dep))
    long = F.lpad(code, 3, "0")
    early = (F.when(long == "201", "2A").when(long == "202", "2B")
             .when(long.rlike("^9[78][1-9]"), long).otherwise(F.substring(long, 1, 2)))
    late = F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)
    return F.when(an <= LAST_LONG_DEPARTMENTS, early).otherwise(late)


def coordinate_number(text: F.Column) -> F.Column:
    """A coordinate text with a dot or a comma as number; anything else is null."""
    return parse_number(F.regexp_replace(text, ",", "."))


def degrees(lat: F.Column, long: F.Column) -> tuple[F.Column, F.Column]:
    """Coordinates as degrees, from numbers that may be scaled by 100,000.

    A pair is scaled if either value lies outside the range of degrees; both are then divided. The pair (0, 0) stands for
    an unknown position and gives nulls.
    """
    scaled = F.coalesce(F.abs(lat) > 90, F.lit(False)) | F.coalesce(F.abs(long) > 180, F.lit(False))
    known = ~F.coalesce((lat == 0) & (long == 0), F.lit(False))
    return tuple(F.when(known, c / F.when(scaled, 100_000.0).otherwise(1.0)) for c in (lat, long))


def curated_year(raw: DataFrame, century: int | None) -> F.Column:
    return F.coalesce(expand_year(parse_int(raw["an"]), century), F.lit(0))


def curated_department(raw: DataFrame, century: int | None) -> F.Column:
    """The department in one form; a row without a year takes that of its id, which starts with it."""
    an = curated_year(raw, century)
    return department(raw["dep"], F.when(an > 0, an).otherwise(F.substring(raw["Num_Acc"], 1, 4).try_cast("int")))


def typed_fields(raw: DataFrame, keep: Sequence[str] = (), century: int | None = 2000) -> DataFrame:
    """Raw text rows in curated form, before anything is filled in: ``keep``, then the 16 fields and ``year``.

    ``an`` (two-digit years expanded), ``mois`` and ``jour`` become ints, coordinates degrees, and codes lose the `.0` of
    numbers and take one form for all years. ``hrmn`` stays as it is.
    """
    # Numbers are parsed in a projection of their own: every use below would repeat the parsing.
    raw = raw.withColumns({"_lat": coordinate_number(raw["lat"]), "_long": coordinate_number(raw["long"])})
    lat, long = degrees(F.col("_lat"), F.col("_long"))
    return raw.select(
        *keep, F.col("Num_Acc"), curated_year(raw, century).alias("an"),
        parse_int("mois").alias("mois"), parse_int("jour").alias("jour"),
        F.col("hrmn"), *[strip_float_suffix(c).alias(c) for c in CATEGORICAL_CODES],
        strip_float_suffix("com").alias("com"), F.col("adr"), F.col("gps"), lat.alias("lat"), long.alias("long"),
        curated_department(raw, century).alias("dep"), F.col("year"))


def filled_fields(typed: DataFrame) -> DataFrame:
    """Typed rows after the six imputation steps, with the hour of day and four-digit times; still without one-hot vectors."""
    filled = impute.impute_all(typed).withColumn("hour", hour_of_day("hrmn"))
    return filled.withColumn("hrmn", F.lpad(F.coalesce(F.regexp_replace("hrmn", "[^0-9]", ""), F.lit("")), 4, "0"))


def curate(raw: DataFrame, century: int | None = 2000) -> DataFrame:
    """Raw text rows -> typed curated rows (row count unchanged), with one-hot vectors of the five small codes fitted on these rows."""
    typed = typed_fields(raw, century=century)
    # Imputation never touches the five codes, so the encoders are fitted on a scan of just those
    # columns rather than on the imputed rows.
    model = features.fit_one_hot(typed.select(*CATEGORICAL_CODES), CATEGORICAL_CODES)
    return features.apply_one_hot(model, filled_fields(typed), CATEGORICAL_CODES).select(*CURATED_COLUMNS)


def raw_key_counts(raw: DataFrame, century: int | None = 2000) -> DataFrame:
    """Rows per curated (year, department) estimated from two raw columns, for file sizing.

    Rows whose department curation fills count under null here, which only shifts file sizes.
    """
    return raw.groupBy(curated_year(raw, century).alias("an"), curated_department(raw, century).alias("dep")).count()
