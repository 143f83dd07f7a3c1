"""Small made-up inputs for the rules of decoding, number parsing, curation and map zones."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from roadlens.functions import is_json_object, normalize_year, parse_number
from roadlens.operators import analytics, search, sketches
from roadlens.operators.curation import curate
from roadlens.plans import jobs
from roadlens.schema import CANONICAL_COLUMNS
from roadlens.sources import source_files
from roadlens.streaming import landing

LONG = 100_000


def test_long_quoted_fields_are_split(spark):
    header = "Num_Acc;adr;dep"
    lines = [("f.csv", 1, header), ("f.csv", 2, f'1;"{"a" * LONG}";75'), ("f.csv", 3, f'2;"{"b;" * LONG}'),
             ("f.csv", 4, '3;"say ""hi"";";75')]
    parsed = source_files.parsed_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = {r.Num_Acc: r for r in source_files.align_by_name(parsed).collect()}
    assert rows["1"].adr == "a" * LONG and rows["1"].dep == "75"
    assert rows["3"].adr == 'say "hi";'
    assert [r.line_no for r in source_files.malformed_lines(parsed).collect()] == [3]


def test_only_whole_json_objects_decode(spark):
    good = ['{"a":1}', "{}", ' {"a":{"b":[1]}} ', '{"a":1,"a":2}']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', "{'a':1}", '{"a":1', "[1]", "3", "", None, '{"a":1}]', '{"a":1}}']
    df = spark.createDataFrame([(v,) for v in good + bad], "value string").select("value", is_json_object("value").alias("ok"))
    assert {r.value for r in df.where("ok").collect()} == set(good)


def test_nested_numbers_do_not_stand_for_fields(spark):
    values = ['{"x":{"lat":5},"lat":"48"}', '{"lat":48.8501200,"x":{"lat":5}}', '{"x":{"lat":5}}']
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "msg_offset long, msg_partition int, value string")
    assert [r.lat for r in landing.decoded(df).orderBy("msg_offset").collect()] == ["48", "48.8501200", None]


def test_numbers_end_with_their_text(spark):
    df = spark.createDataFrame([("48.85",), ("48.85\n",), ("2019d",), ("2019f",), ("2019.0",), ("2e3",), (None,)], "v string")
    rows = df.select(parse_number("v").alias("n"), normalize_year("v").alias("y")).collect()
    assert [r.n for r in rows] == [48.85, None, None, None, 2019.0, None, None]
    assert [r.y for r in rows] == ["48", "0", "0", "0", "2019", "2000", "0"]


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("1", ""), ("1", "a"), ("1", "b"), ("1", None)], "dep string, com string")
    assert sketches.approx_distinct_by_group(df, "dep", "com").first()[1] == 3


def _raw(spark, rows):
    kept = ["Num_Acc", "an", "hrmn", "com", "lat", "long", "dep"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in kept))
    code = F.substring("Num_Acc", -1, 1)  # the encoders need codes of at least two values
    return df.select(*[F.col(c) if c in kept else code.alias(c) for c in CANONICAL_COLUMNS],
                     F.lit(2005).alias("year"))


def test_curation_keeps_and_converts_observed_values(spark):
    raw = _raw(spark, [
        ("200500000001", "5", "930", "001.0", "4885012", "235012", "750.0"),
        ("201500000002", "2015", None, "101", "48.85", "2.35", "75"),
        ("201900000003", "2019", "09:30", "75101", "48,8501200", "-0,2845090", "75"),
        ("200700000004", "7", "15420", "001", "4200000.0", "900000.0", "201"),
        ("200800000005", "0", "1200", "001", "100", "200", "10.0"),
        ("201000000006", "2010", "1200", "001", None, None, "10")])
    rows = {r.Num_Acc[-1]: r for r in curate(raw).collect()}
    assert [rows[i].dep for i in "123456"] == ["75", "75", "75", "2A", "01", "10"]
    assert (rows["1"].lat, rows["1"].long) == (48.85012, 2.35012)
    assert (rows["3"].lat, rows["3"].long) == (48.85012, -0.284509)
    assert (rows["5"].lat, rows["5"].long) == (0.001, 0.002)
    assert [rows[i].hrmn for i in "1234"] == ["0930", "0000", "0930", "1542"]
    assert rows["1"].com == "001"


def test_message_jobs_read_folders_of_part_files(spark, sf_small, scratch_dir):
    whole = spark.read.parquet(os.path.join(sf_small, "accident_messages.parquet"))
    whole.repartition(3).write.parquet(f"{scratch_dir}/accident_messages.parquet")
    for job in (jobs.decode_messages, jobs.message_audit, jobs.land_raw_by_year, jobs.ingest_accident_stream,
                jobs.ingest_quarantine, jobs.stream_department_year_counts, jobs.stream_latest_by_id):
        one, parts = job(spark, sf_small), job(spark, scratch_dir)
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).isEmpty(), job.__name__


def test_latest_by_id_of_an_empty_topic_is_empty(spark, sf_small, scratch_dir):
    whole = spark.read.parquet(os.path.join(sf_small, "accident_messages.parquet"))
    whole.limit(0).write.parquet(f"{scratch_dir}/accident_messages.parquet")
    assert jobs.stream_latest_by_id(spark, scratch_dir).count() == 0


def test_full_refresh_keeps_every_accident(spark, sf_small):
    counts = {r.stage: r.n_rows for r in jobs.full_accident_refresh(spark, sf_small).collect()}
    cleaned = jobs.cleaned_sources(spark, sf_small)
    assert counts["cleaned_rows"] == counts["raw_rows"] == counts["curated_rows"] == cleaned.count()
    assert 0.9 * cleaned.select("Num_Acc").distinct().count() < counts["documents"] <= cleaned.select("Num_Acc").distinct().count()


def test_published_messages_hold_all_keys(spark, sf_small):
    rows = jobs.publish_accident_messages(spark, sf_small).limit(50).collect()
    assert rows and all(list(json.loads(r.value)) == list(CANONICAL_COLUMNS) for r in rows)
    assert any(None in json.loads(r.value).values() for r in rows)


def test_zones_join_neighbours_through_corners(spark):
    cells = [(10, 10, 6), (11, 11, 6), (12, 12, 6), (20, 20, 7), (30, 30, 1), (40, 40, 1), (50, 50, 1)]
    points = [(lat / 10 + 0.05, lon / 10 + 0.05) for lat, lon, n in cells for _ in range(n)]
    zones = analytics.hotspot_zones(spark.createDataFrame(points, "lat double, long double"), factor=1.0)
    assert {(r.cell_lat, r.zone, r.zone_n) for r in zones.collect()} == {(10, 1, 18), (11, 1, 18), (12, 1, 18), (20, 2, 7)}


def test_mapping_lies_beside_the_bulk_files(spark, sf_small, scratch_dir):
    search.write_mapping(spark, f"{scratch_dir}/mapping")
    fields = json.loads(spark.read.text(f"{scratch_dir}/mapping").first()[0])["mappings"]["properties"]
    assert fields["location"] == {"type": "geo_point"} and fields["lum_ohe"] == {"type": "float", "index": False}
    report = {r.field: r for r in jobs.publish_search_index(spark, sf_small).collect()}
    assert set(report) == set(fields) and report["location"].filled == report["location"].documents > 0


def test_files_of_several_dialects_combine(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for name, text in (("caracteristique-2005-1.csv", "Num_Acc,an,dep\n1,5,750\n2,5\n"),
                       ("caracteristique-2019-1.csv", 'dep;Num_Acc;adr\n75;3;"rue; été"\n'), ("other.csv", "Num_Acc\n9\n")):
        with open(f"{scratch_dir}/in/{name}", "w", encoding="latin-1") as f:
            f.write(text)
    rows = jobs.combine_csv_files(spark, f"{scratch_dir}/in/caracteristique-*.csv", f"{scratch_dir}/out").collect()
    assert {(r.Num_Acc, r.dep, r.adr) for r in rows} == {("1", "750", None), ("3", "75", "rue; été")}
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 1
