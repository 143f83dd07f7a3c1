"""Repaired lines, yearly deliveries, payloads landed once, scored messages and published changes."""

from __future__ import annotations

import glob
import json
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import curation, ml, search, search_changes
from roadlens.plans import jobs, reports
from roadlens.schema import CANONICAL_COLUMNS, CATEGORICAL_CODES, MESSAGE_SCHEMA, RAW_SCHEMA
from roadlens.sources import curated as curated_io, line_repair, source_files, topics, yearly
from roadlens.streaming import ingest, landing, scoring

HEADER = list(CANONICAL_COLUMNS)


def _every_way(fields, header, separator):
    """All ways to join neighbours so that every column fits."""
    found = []
    for cuts in combinations(range(1, len(fields)), len(header) - 1):
        edges = [0, *cuts, len(fields)]
        joined = [separator.join(fields[a:b]) for a, b in zip(edges, edges[1:])]
        if all(c == "adr" or line_repair._fits(c, v) for c, v in zip(header, joined)):
            found.append(joined)
    return found


@pytest.mark.parametrize(("line", "separator"), [
    ("201300800200;2013;5;25;2245;1;1;1;1;3;616;rue A; bis ;M;4461178;289191;76", ";"),
    ("201300800200,13,5,25,930,1,1,1,1,3,616,rue A, 2, bis,M,48,85,2,35,76", ","),
    ("201300800200,13,5,25,930,1,1,1,1,3,616,,,M,48,85,76", ","),
    ("201300800200;2013;5;25;2245;1;1;1;1;3;616;;;;;;76;", ";"),
    ("201300800200,13,5,25,930,1,1,1,1,3,616,,,48,85,76,77", ","),
    ("x;2013;5;25;2245;1;1;1;1;3;616;rue A;M;1;2;76;9", ";"),
    ("201300800200;2013;5;25;09:30;1;1;1;1;3;2A1;5;6;7;8;M;-48.5;2,5;2A", ";")])
def test_a_line_is_repaired_if_one_way_fits(line, separator):
    fields = line.split(separator)
    ways = _every_way(fields, HEADER, separator)
    assert line_repair.rejoined(fields, HEADER, separator) == (ways[0] if len(ways) == 1 else None)


def test_repaired_lines_leave_quarantine(spark):
    """Made-up lines: one broken by its address, one that fits in no way, one cut short."""
    head = ";".join([*HEADER[:-1], "", "dep"])
    good = "1;2013;5;25;2245;1;1;1;1;3;616;rue A;M;4461178;289191;;76"
    lines = [(1, head), (2, good), (3, good.replace("rue A", "rue A; bis")), (4, good.replace("rue A;M", "rue A;x;MM")), (5, "1;2")]
    parsed = source_files.parsed_lines(spark.createDataFrame([("a.csv", n, x) for n, x in lines], "file_name string, line_no long, line string"))
    rows = line_repair.repaired_lines(parsed).collect()
    assert [(r.line_no, r.adr, r.gps, r.dep, r.lat) for r in rows] == [(3, "rue A; bis", "M", "76", "4461178")]
    assert rows[0].__fields__ == [*CANONICAL_COLUMNS, "file_name", "line_no"]


def _raw(spark, rows):
    """Made-up raw rows; fields not given are null."""
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)


def test_a_year_is_replaced_and_nothing_else(spark, scratch_dir):
    table = os.path.join(scratch_dir, "curated")
    base = {"mois": "1", "jour": "2", "hrmn": "0930", "lat": "48.5", "long": "2.5", "year": 2019}
    stored = [{**base, "Num_Acc": f"2019{i}", "an": "2019", "dep": "75", "lum": str(i % 3 + 1)} for i in range(9)]
    stored += [{**base, "Num_Acc": f"2020{i}", "an": "2020", "dep": "13", "lum": "1"} for i in range(4)]
    curated_io.write_curated(curation.curate(_raw(spark, stored)), table)
    before = curated_io.read_curated(spark, table).where("an = 2019").collect()

    delivery = _raw(spark, [{**base, "Num_Acc": f"2020{i}x", "an": "20", "dep": "69", "lum": lum} for i, lum in enumerate(["3", "2", None, "9"])]
                    + [{**base, "Num_Acc": "other", "an": "2018", "dep": "69"}])
    for _ in range(2):
        assert yearly.load_year(spark, delivery, table, 2020)
        rows = curated_io.read_curated(spark, table)
        assert sorted(map(str, rows.where("an = 2019").collect())) == sorted(map(str, before))
        assert {(r.Num_Acc, r.dep) for r in rows.where("an != 2019").collect()} == {(f"2020{i}x", "69") for i in range(4)}
        for c in CATEGORICAL_CODES:
            vectors = rows.groupBy(c).agg(F.count_distinct(f"{c}_ohe").alias("n"), F.first(f"{c}_ohe").alias("v")).collect()
            assert all(r.n == 1 for r in vectors) and len({len(r.v) for r in vectors}) == 1
    assert not yearly.load_year(spark, delivery.where("an = '2018'"), table, 2020)
    assert curated_io.read_curated(spark, table).count() == 13


def _topic(spark, folder, values, start=0):
    rows = [("accidents", i % 2, start + i, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_a_payload_lands_once_across_batches_and_restarts(spark, scratch_dir):
    """Made-up messages: retries, equal rows in different text, and broken JSON."""
    topic, paths = os.path.join(scratch_dir, "topic"), ingest.IngestPaths(os.path.join(scratch_dir, "landing"))
    values = ['{"Num_Acc":"1","an":2019}', '{"Num_Acc":"1", "an":2019}', '{"Num_Acc":"2","an":2020}', '{"a":1},"x":2', '{"a":1} x', "[1]", None]
    for start in (0, 100):
        _topic(spark, topic, values + values[:2], start)
        ingest.run_ingest(topics.read_topic_stream(spark, topic), paths, once=True)
        assert sorted(r.Num_Acc for r in ingest.read_landed(spark, paths.raw).collect()) == ["1", "1", "2"]
    ingest.run_ingest(topics.read_topic_stream(spark, topic), paths, once=True)
    assert ingest.read_landed(spark, paths.raw).count() == 3
    assert ingest.read_quarantine(spark, paths.quarantine).count() == 2 * 4


def test_messages_are_scored_once(spark, sf_small, scratch_dir):
    rows = ml.severity_rows(reports.curated(spark, sf_small), reports.labels(spark, sf_small))
    model = ml.fit_severity(rows, trees=3, depth=3)
    known = {r.grav for r in rows.select("grav").distinct().collect()}
    topic, out, check = (os.path.join(scratch_dir, x) for x in ("topic", "scores", "check"))
    # Made-up accidents: two alike but for the way they are written, one with nothing known, one with unknown codes.
    values = [json.dumps(x) for x in ({"Num_Acc": "2005", "an": 5, "dep": "750", "hrmn": 930, "lat": 4885000, "long": 235000, "atm": 1.0},
                                      {"Num_Acc": "2015", "an": 2015, "dep": 75, "hrmn": "09:30", "lat": "48,85", "long": "2,35", "atm": "1"},
                                      {}, {"Num_Acc": "9", "atm": "99", "dep": "none"})] + ["{broken", None]
    for n in (1, 2):
        _topic(spark, topic, values, 100 * n)
        for _ in range(2):
            scoring.start_scoring(topics.read_topic_stream(spark, topic), model, out, check).awaitTermination()
        got = {(r.msg_partition, r.msg_offset): r for r in scoring.read_scores(spark, out).collect()}
        assert len(got) == 4 * n == scoring.read_scores(spark, out).count()
        assert got[0, 100 * n].prediction == got[1, 100 * n + 1].prediction and {r.prediction for r in got.values()} <= known


def test_only_changes_are_published(spark, sf_small, scratch_dir):
    docs = search.search_documents(reports.curated(spark, sf_small)).cache()
    index = search_changes.PublishedIndex(spark, os.path.join(scratch_dir, "published"))
    bulk = os.path.join(scratch_dir, "bulk")

    def publish(rows):
        actions = {r.doc_id: r.action for r in search_changes.publish_changes(rows, index, bulk).collect()}
        lines = [json.loads(r.value) for r in spark.read.text(bulk).collect()]
        written = {a["_id"]: kind for x in lines for kind, a in x.items() if kind in ("index", "delete") and isinstance(a, dict) and "_id" in a}
        assert written == actions
        assert sum("doc_id" in x for x in lines) == sum(a == "index" for a in actions.values())
        return actions

    ids = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert publish(docs) == dict.fromkeys(ids, "index") and publish(docs) == {}
    gone, changed = ids[0], ids[1]
    later = docs.where(F.col("doc_id") != gone).withColumn("adr", F.when(F.col("doc_id") == changed, None).otherwise(F.col("adr")))
    assert publish(later) == {gone: "delete", changed: "index"} and publish(later) == {}
    assert publish(docs.limit(0)) == dict.fromkeys(ids[1:], "delete") and publish(docs.limit(0)) == {}


def test_numbers_keep_their_text_and_broken_json_is_refused(spark):
    """Made-up messages with the same key inside another field, spaces, exponents and a number in quotes."""
    values = ['{"lat":48.8501200,"long":{"lat":1.50},"dep":1.0}', '{ "lat" : 1e2 , "adr":"\\"lat\\":7.10,", "dep":"1.0"}', '{"lat":1},"dep":2', '"{"', "null"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = landing.landing_fields(df).select("lat", "dep").collect()
    assert [tuple(r) for r in got] == [("48.8501200", "1"), ("1e2", "1.0")]
    assert landing.undecodable(df.selectExpr("1 msg_partition", "1 msg_offset", "value")).count() == 3


def test_repair_job_writes_repaired_rows_with_the_cleaned_table(spark, sf_medium):
    repaired = {(r.file_name, r.line_no) for r in jobs.repair_broken_lines(spark, sf_medium).collect()}
    broken = {(r.file_name, r.line_no) for r in jobs.quarantine_malformed_lines(spark, sf_medium).where("reason = 'too_many_fields'").collect()}
    assert repaired and repaired <= broken


def test_a_tidy_raw_table_holds_each_row_once_in_its_year(spark, scratch_dir):
    """Made-up raw rows: copies in two directories, a misfiled row, one differing only by null and text, and rows without a year."""
    rows = [{"Num_Acc": "1", "an": "2019", "year": 2019}] * 3 + [{"Num_Acc": "1", "an": "2019", "year": 2020}]
    rows += [{"Num_Acc": "1", "an": "2019", "adr": "nan", "year": 2020}, {"Num_Acc": "2", "an": "5", "year": 5}]
    rows += [{"an": "x", "year": 0}, {"an": None, "year": 2019}, {"an": None, "year": 2020}]
    raw, out = _raw(spark, rows).repartition(5), os.path.join(scratch_dir, "tidy")
    report = {tuple(r) for r in jobs.tidy_raw(raw, out).collect()}
    assert report == {(2019, 2, 3, 1), (5, 1, 0, 0), (0, 2, 1, 1)}

    tidy = ingest.read_landed(spark, out)
    assert {(r.year, r.an, r.adr) for r in tidy.collect()} == {
        (2019, "2019", None), (2019, "2019", "nan"), (5, "5", None), (0, "x", None), (0, None, None)}
    assert all(len(glob.glob(os.path.join(out, f, "*.parquet"))) == 1 for f in os.listdir(out) if f.startswith("year="))
    again = jobs.tidy_raw(tidy, os.path.join(scratch_dir, "again")).collect()
    assert {tuple(r) for r in again} == {(y, n, 0, 0) for y, n, _, _ in report}
    assert jobs.tidy_raw(raw.limit(0), os.path.join(scratch_dir, "none")).count() == 0
