"""Column functions and operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from roadlens.functions import (
    accident_timestamp,
    hour_of_day,
    hour_prefix,
    is_json_object,
    normalize_code,
    normalize_time,
    normalize_year,
    parse_number,
    split_csv,
)
from roadlens.operators import features, impute, profile


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_year(spark):
    assert _one(spark, [None, "2019.0", "5", "abc", "-3.7"], normalize_year) == ["0", "2019", "5", "0", "-3"]


def test_normalize_time_pads_without_cutting(spark):
    got = _one(spark, [None, "09:30", "930", "5", "12:30:45", "15420"], normalize_time)
    assert got == ["0000", "0930", "0930", "0005", "123045", "15420"]


def test_normalize_code_pads_without_cutting(spark):
    got = _one(spark, [None, "11", "75056", "2A004"], normalize_code)
    assert got == ["0000", "0011", "75056", "2A004"]


def test_hour_of_day(spark):
    got = _one(spark, ["0930", "930", "23:59", "123045", "", "2400", "1260", "2460", None, "ab"], hour_of_day)
    assert got == [9, 9, 23, 12, 0, None, None, None, None, 0]


def test_hour_prefix(spark):
    assert _one(spark, ["09:30", "930", "9:30", "5", None], hour_prefix) == [9, 93, None, 5, None]


def test_parse_number_accepts_plain_decimals_only(spark):
    got = _one(spark, ["2.35", ".5", "5.", "-1.55", "+2", "2,35", "nan", "1e2", "", None, "4885012.0"],
               parse_number)
    assert got == [2.35, 0.5, 5.0, -1.55, 2.0, None, None, None, None, None, 4885012.0]


def test_accident_timestamp(spark):
    # Dates and times made up for the test, including impossible ones.
    rows = [(2019, 11, 30, "0930"), (2019, 4, 31, "0930"), (2020, 2, 29, "2359"), (2019, 2, 29, "0000"),
            (2019, 1, 1, "2400"), (0, 1, 1, "0930"), (2019, 1, 1, "930"), (None, 1, 1, "0930")]
    df = spark.createDataFrame(rows, "an int, mois int, jour int, hrmn string")
    got = [r.ts for r in df.select(accident_timestamp("an", "mois", "jour", "hrmn").alias("ts")).collect()]
    assert got == [datetime.datetime(2019, 11, 30, 9, 30), None, datetime.datetime(2020, 2, 29, 23, 59),
                   None, None, None, None, None]


def test_split_csv_quotes(spark):
    # Lines made up for the test, including an unclosed quote.
    lines = ['a;"b;c";"d""e"', ';', 'x;"open;rest', '"abc"def;g', 'a;b;']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [list(r.f) for r in df.select(split_csv("line", ";").alias("f")).collect()]
    assert got == [["a", "b;c", 'd"e'], ["", ""], ["x", "open;rest"], ["abcdef", "g"], ["a", "b", ""]]


def test_is_json_object(spark):
    # Message values made up for the test, including broken JSON.
    values = ['{"a":1}', "{}", "5", "[1]", '{"a":', None, '"s"']
    assert _one(spark, values, is_json_object) == [True, True, False, False, False, False, False]


def test_imputation_order(spark):
    # Accident rows made up for the test.
    rows = [("1", "01", 40.0, "A"), ("2", "01", 44.0, "A"), ("3", "01", None, None), ("4", "01", 42.0, "M"),
            ("5", "02", None, None), ("6", None, 51.0, "A"), ("7", None, None, None)]
    df = spark.createDataFrame(rows, "id string, dep string, lat double, gps string").withColumn(
        "long", F.col("lat")).withColumn("adr", F.lit(None).cast("string")).withColumn(
        "com", F.lit(None).cast("string"))
    out = {r.id: (r.dep, r.lat, r.gps) for r in impute.impute_all(df).collect()}
    assert out == {"1": ("01", 40.0, "A"), "2": ("01", 44.0, "A"), "3": ("01", 42.0, "A"),
                   "4": ("01", 42.0, "M"), "5": ("02", 45.0, "A"), "6": ("01", 51.0, "A"),
                   "7": ("01", 51.0, "A")}


def test_null_mode_fills_nothing_then_unknown(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([("1", "01", None), ("2", "01", None), ("3", "01", "M")],
                               "id string, dep string, gps string")
    out = {r.id: r.gps for r in impute.impute_code(df).collect()}
    assert out == {"1": "Unknown", "2": "Unknown", "3": "M"}


def test_one_hot_and_index_order(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), ("10",), (None,)], "lum string")
    encoded, _ = features.encode_categoricals(df, ["lum"], "_vec")
    got = {r.lum: list(r.lum_vec) for r in encoded.collect()}
    assert got == {"1": [1.0, 0.0, 0.0], "10": [0.0, 1.0, 0.0], "2": [0.0, 0.0, 1.0], None: [0.0, 0.0, 0.0]}


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "x double")
    r = profile.describe_numeric(df, ["x"]).first()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)


def test_exact_quantiles_bounded_path_matches_numpy(spark):
    import numpy as np

    from roadlens.operators.quantiles import exact_quantiles

    # Many repeated values and a small accuracy force the bounded candidate search.
    vals = [float((i * 7919) % 13) for i in range(3000)] + [0.5 * i for i in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.p: r.q for r in exact_quantiles(df, ["x"], [0.1, 0.5, 0.9], accuracy=40).collect()}
    for p, q in got.items():
        assert abs(q - float(np.quantile(vals, p))) < 1e-9


def test_union_by_name_keeps_order_and_fills_nulls(spark):
    from roadlens.operators.relational import union_by_name

    # Tables made up for the test.
    a = spark.createDataFrame([("1", "x")], "Num_Acc string, adr string")
    b = spark.createDataFrame([("y", "2", "75"), ("y", "2", "75")], "adr string, Num_Acc string, dep string")
    out = union_by_name([a, b])
    assert out.columns == ["Num_Acc", "adr", "dep"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", "y", "75"), ("2", "y", "75")]


def test_coordinate_text_filter(spark):
    from roadlens.operators.search import filter_coords_numeric

    # Coordinate texts made up for the test.
    longs = ["2.35", ".5", "5.", "-1.55", "2,35", "nan", "None", "1e2", "181", "", None]
    df = spark.createDataFrame([("45.0", x) for x in longs], "lat string, long string")
    assert [r.long for r in filter_coords_numeric(df).collect()] == ["2.35", ".5", "5.", "-1.55"]
    assert [r.long for r in filter_coords_numeric(df, signed=False).collect()] == ["2.35", ".5", "5."]


def test_stringify_and_global_mean(spark):
    from roadlens.operators.relational import global_mean
    from roadlens.sources.raw import stringify_columns

    df = spark.createDataFrame([(1, 2.5, None), (3, None, None)], "a int, b double, c double")
    assert [f.dataType.simpleString() for f in stringify_columns(df).schema] == ["string"] * 3
    r = global_mean(df, ["a", "b", "c"]).first()
    assert (r.a, r.b, r.c) == (2.0, 2.5, None)


def test_exact_quantiles_near_the_search_threshold(spark):
    import random

    import numpy as np

    from roadlens.operators.quantiles import exact_quantiles

    rnd = random.Random(7)
    for n in (1900, 2100, 2600):
        # Values made up for the test: continuous with some ties.
        vals = [round(rnd.gauss(0, 1), 3) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        got = {r.p: r.q for r in exact_quantiles(df, ["x"], [0.01, 0.25, 0.5, 0.9, 0.99], accuracy=1000).collect()}
        for p, q in got.items():
            assert abs(q - float(np.quantile(vals, p))) < 1e-9, (n, p)


def test_saved_encoder_encodes_later_rows_the_same(spark, scratch_dir):
    import os

    # Codes made up for the test; the later batch holds an unseen code and a null.
    first = spark.createDataFrame([("1",), ("1",), ("2",), ("10",)], "lum string")
    later = spark.createDataFrame([("2",), ("10",), ("7",), (None,)], "lum string")
    model = features.fit_one_hot(first, ["lum"])
    path = os.path.join(scratch_dir, "encoder")
    features.save_encoder(model, path)
    again = features.load_encoder(path)
    a = [list(r.lum_vec) for r in features.apply_one_hot(model, later, ["lum"], "_vec").collect()]
    b = [list(r.lum_vec) for r in features.apply_one_hot(again, later, ["lum"], "_vec").collect()]
    assert a == b == [[0.0, 0.0, 1.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_one_hot_of_columns_with_one_value_or_none(spark):
    from roadlens.operators import features
    df = spark.createDataFrame([("1", None), (None, None), ("1", None)], "lum string, atm string")
    got, _ = features.encode_categoricals(df, ["lum", "atm"])
    assert sorted((r.lum_vec, r.atm_vec) for r in got.collect()) == [([0.0], []), ([1.0], []), ([1.0], [])]


def test_quantiles_skip_columns_without_values(spark):
    from roadlens.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(1.0, None, float("nan")), (4.0, None, None)], "x double, y double, z double")
    assert [(r.column_name, r.p, r.q) for r in exact_quantiles(df, ["x", "y", "z"], [0.5]).collect()] == [("x", 0.5, 2.5)]
    assert exact_quantiles(df, ["y"], [0.5]).count() == 0
