"""Report jobs over the curated and raw accident tables.

Each function takes a session and the folder holding the tables (``<name>.parquet`` each) and
returns the report as a lazy ``DataFrame``; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.functions import accident_timestamp as ts_expr
from roadlens.functions import hour_of_day as hour_expr
from roadlens.functions import hour_prefix as prefix_expr
from roadlens.operators import analytics, impute, nearest, profile, quality, severity, sketches, stats
from roadlens.schema import CURATED_COLUMNS, CURATED_SCHEMA, SEVERITY_SCHEMA
from roadlens.sources.raw import read_raw, read_raw_clean, type_raw
from roadlens.sources.tables import read_table


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curated_accidents", CURATED_SCHEMA).select(*CURATED_COLUMNS)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accident_severity", SEVERITY_SCHEMA)


# ---- curated analytics ------------------------------------------------------------------------

def hour_histogram(spark: SparkSession, tables_dir: str, interval: int = 1) -> DataFrame:
    return analytics.hour_histogram(curated(spark, tables_dir), interval)


def year_histogram(spark: SparkSession, tables_dir: str, interval: int = 1) -> DataFrame:
    return analytics.year_histogram(curated(spark, tables_dir), interval)


def department_breakdown(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.department_breakdown(curated(spark, tables_dir), k)


def lighting_breakdown(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.lighting_breakdown(curated(spark, tables_dir), k)


def geo_heatmap(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1) -> DataFrame:
    return analytics.geo_heatmap(curated(spark, tables_dir), cell_deg)


def hotspots(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1, k: int = 20) -> DataFrame:
    return analytics.hotspots(curated(spark, tables_dir), cell_deg, k)


def hotspots_by_year(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1, k: int = 5) -> DataFrame:
    return analytics.hotspots_by_year(curated(spark, tables_dir), cell_deg, k)


def hotspot_zones(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1, factor: float = 5.0) -> DataFrame:
    return analytics.hotspot_zones(curated(spark, tables_dir), cell_deg, factor)


def significant_hotspots(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1, least_z: float = 1.96) -> DataFrame:
    return analytics.significant_hotspots(curated(spark, tables_dir), cell_deg, least_z)


def map_counts_by_zoom(spark: SparkSession, tables_dir: str, deepest: int = 12) -> DataFrame:
    return analytics.map_counts_by_zoom(curated(spark, tables_dir), deepest)


def categorical_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the coded features and severity hang together, pair by pair."""
    rows = curated(spark, tables_dir).join(labels(spark, tables_dir), "Num_Acc", "left")
    return stats.categorical_association(rows, ("lum", "agg", "int", "atm", "col", "gps", "com", "dep", "hour", "grav"))


def department_from_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department of the nearest accident, for accidents that have a position but no department."""
    return nearest.department_from_position(read_raw_clean(spark, tables_dir))


def department_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.department_hour_summary(curated(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekday_hour_profile(curated(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_trend(curated(spark, tables_dir))


def weather_lighting_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weather_lighting_crosstab(curated(spark, tables_dir))


def lighting_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lighting_by_hour(curated(spark, tables_dir))


def counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.counts_by_hour(curated(spark, tables_dir))


def yearly_department_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yearly_department_change(curated(spark, tables_dir))


def top_communes_per_department(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return analytics.top_communes_per_department(curated(spark, tables_dir), k)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return analytics.table_preview(curated(spark, tables_dir), n)


def select_key_columns(spark: SparkSession, tables_dir: str,
                       columns=("Num_Acc", "an", "mois", "jour", "hrmn", "lat", "long", "dep", "atm")
                       ) -> DataFrame:
    return analytics.select_key_columns(curated(spark, tables_dir), columns)


def accident_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return c.select("Num_Acc", ts_expr("an", "mois", "jour", "hrmn").alias("ts"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(curated(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_categorical(curated(spark, tables_dir))


def curated_sentinel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sentinel_report(curated(spark, tables_dir))


def coordinate_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coordinate_validity_report(curated(spark, tables_dir))


def approx_distinct_communes_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_by_group(curated(spark, tables_dir), "dep", "com")


def approx_coordinate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_quantiles(curated(spark, tables_dir), "dep", ["lat", "long"])


# ---- severity labels --------------------------------------------------------------------------

def severity_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = severity.labelled(curated(spark, tables_dir), labels(spark, tables_dir))
    return severity.severity_profile(rows, ["dep"])


def severity_by_lighting_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = severity.labelled(curated(spark, tables_dir), labels(spark, tables_dir))
    return severity.severity_profile(rows, ["lum", "hour"])


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.label_coverage(curated(spark, tables_dir), labels(spark, tables_dir))


# ---- raw table --------------------------------------------------------------------------------

def read_raw_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_raw(read_raw_clean(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_shape(read_raw(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(read_raw(spark, tables_dir))


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_clean(spark, tables_dir)
    return raw.select("Num_Acc", "hrmn", hour_expr("hrmn").alias("hour"))


def hour_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_clean(spark, tables_dir)
    return raw.select("Num_Acc", "hrmn", prefix_expr("hrmn").alias("hour_prefix"))


def impute_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = type_raw(read_raw_clean(spark, tables_dir)).select("Num_Acc", "dep", "lat", "long")
    return impute.impute_coordinates(typed).select("Num_Acc", "dep", "lat", "long")


def impute_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_clean(spark, tables_dir).select("Num_Acc", "dep", "gps")
    return impute.impute_code(raw, "gps", "dep").select("Num_Acc", "dep", "gps")


def fill_codes_and_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_clean(spark, tables_dir).select("Num_Acc", "adr", "com", "dep")
    return impute.impute_key(impute.fill_constants(raw), "dep").select("Num_Acc", "adr", "com", "dep")


def department_gps_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.department_modes(read_raw_clean(spark, tables_dir), "dep", "gps")


def most_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.global_modes(read_raw_clean(spark, tables_dir), ("gps", "dep"))


def department_coordinate_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.department_coordinate_means(read_raw_clean(spark, tables_dir))


def group_counts_dep_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.group_counts(read_raw_clean(spark, tables_dir), ("dep", "gps"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_audit(read_raw_clean(spark, tables_dir))


def year_directory_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.year_directory_mismatch(read_raw_clean(spark, tables_dir))


def duplicate_accident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(read_raw(spark, tables_dir))


def latest_raw_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_version(read_raw(spark, tables_dir))


def approx_distinct_accident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct(read_raw(spark, tables_dir), "Num_Acc")


def approx_top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_raw_clean(spark, tables_dir).select("dep"), "dep")

