"""Column expressions for cleaning and normalising accident fields.

Every helper returns a native ``Column`` so whole jobs stay inside whole-stage code generation;
none of them evaluates Python per row. They avoid session-dependent behaviour (ANSI casts raise
on dirty text), using ``try_cast``/``try_*`` functions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the landing step wrote for missing values (pandas' spelling of NaN and None).
NULL_TOKENS = ("nan", "None")

# A plain decimal number: optional sign, digits with at most one dot, at least one digit.
# Comma decimals and exponents do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The same with an exponent, as JSON numbers may have.
EXPONENT_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_null_tokens(c) -> Column:
    """The text with the landing step's null tokens (`nan`, `None`) turned into real nulls."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_number(c) -> Column:
    """A plain decimal number as double; anything else (comma decimals, exponents) is null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_int(c) -> Column:
    """A plain decimal number truncated toward zero as int; null when not a number."""
    return parse_number(c).try_cast("int")


def normalize_year(an) -> Column:
    """Year text at landing: null or unparseable gives `0`, else the number truncated as integer text.

    No century expansion: `5` stays `5`.
    """
    an = _col(an)
    number = F.when(an.rlike(EXPONENT_NUMBER_PATTERN), an.try_cast("double"))
    return F.coalesce(number.try_cast("long"), F.lit(0)).cast("string")


def pad_min(c, width: int, pad: str = "0") -> Column:
    """Left-pad to at least ``width`` characters, never cutting longer text."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), pad)


def normalize_time(hrmn) -> Column:
    """Time text at landing: null gives `0000`; else non-digits removed, left-padded to 4, never cut."""
    digits = F.regexp_replace(_col(hrmn), "[^0-9]", "")
    return F.when(_col(hrmn).isNull(), F.lit("0000")).otherwise(pad_min(digits, 4))


def normalize_code(code, width: int = 4) -> Column:
    """Commune code at landing: null gives `0000`; else left-padded to ``width``, never cut."""
    code = _col(code)
    return F.when(code.isNull(), F.lit("0" * width)).otherwise(pad_min(code, width))


def strip_float_suffix(c) -> Column:
    """Remove one trailing `.0`, the mark pandas leaves on whole numbers read as floats."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def hour_of_day(hrmn) -> Column:
    """Hour of a time text: digits only, padded or cut to 4, read as HHMM; invalid times give null.

    `0930` and `930` give 9, `123045` gives 12, `2400` and `1260` give null, text without digits
    gives 0, null gives null.
    """
    hrmn = _col(hrmn)
    digits = F.regexp_replace(hrmn, "[^0-9]", "")
    hhmm = F.when(F.length(digits) >= 4, F.substring(digits, 1, 4)).otherwise(F.lpad(digits, 4, "0"))
    hh = F.substring(hhmm, 1, 2).try_cast("int")
    mm = F.substring(hhmm, 3, 2).try_cast("int")
    return F.when(hrmn.isNotNull() & (hh <= 23) & (mm <= 59), hh)


def hour_prefix(hrmn) -> Column:
    """Profiling variant of the hour: the first two characters read as an integer when all digits."""
    head = F.substring(_col(hrmn), 1, 2)
    return F.when(head.rlike("^[0-9]+$"), head.try_cast("int"))


def accident_timestamp(an, mois, jour, hrmn) -> Column:
    """Local date and time of an accident, or null when the parts do not form a real moment.

    ``hrmn`` must be exactly four digits HHMM with HH <= 23 and MM <= 59; an impossible date
    (31 April, 29 February of a common year) gives null; the year must be at least 1.
    """
    hrmn = _col(hrmn)
    ok = hrmn.rlike("^[0-9]{4}$") & (_col(an) >= 1)
    hh = F.substring(hrmn, 1, 2).try_cast("int")
    mm = F.substring(hrmn, 3, 2).try_cast("int")
    ts = F.try_make_timestamp_ntz(
        years=_col(an), months=_col(mois), days=_col(jour), hours=hh, mins=mm, secs=F.lit(0))
    return F.when(ok & (hh <= 23) & (mm <= 59), ts)


def finite_coordinates(lat="lat", lon="long") -> Column:
    """True when both coordinates are non-null, finite and within [-90, 90] and [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull() & lon.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def geo_point(lat="lat", lon="long") -> Column:
    """Geo point struct ``{lat, lon}`` as search engines expect it (``long`` becomes ``lon``)."""
    return F.struct(_col(lat).cast("double").alias("lat"), _col(lon).cast("double").alias("lon"))


def grid_cell(c, cell_deg: float) -> Column:
    """Index of the fixed-size map cell holding a coordinate, ``floor(c / d)`` as bigint."""
    return F.floor(_col(c).cast("double") / F.lit(float(cell_deg))).cast("bigint")
