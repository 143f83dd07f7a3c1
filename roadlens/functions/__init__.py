"""Column expressions used across the library."""

from roadlens.functions.scalars import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    accident_timestamp,
    finite_coordinates,
    geo_point,
    grid_cell,
    hour_of_day,
    hour_prefix,
    normalize_code,
    normalize_time,
    normalize_year,
    pad_min,
    parse_int,
    parse_number,
    strip_float_suffix,
    without_null_tokens,
)
from roadlens.functions.text_formats import (
    header_separator,
    is_json_object,
    json_fields_as_text,
    json_object_of_text,
    split_csv,
    split_csv_raw,
    unquote_csv,
)
