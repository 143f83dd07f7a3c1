"""Sinks and stream guarantees: bulk files, SQL registration, restarts, empty topics, curation."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from roadlens.operators import search
from roadlens.plans import jobs, reports
from roadlens.schema import CATEGORICAL_CODES, MESSAGE_SCHEMA
from roadlens.sources import catalog, curated as curated_io
from roadlens.streaming import ingest, reports as stream_reports
from roadlens.sources import topics


def test_bulk_files_pair_actions_with_documents(spark, sf_small, scratch_dir):
    cur = reports.curated(spark, sf_small)
    out = os.path.join(scratch_dir, "bulk")
    stats = search.write_bulk_files(cur, out, max_docs=100)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    docs = 0
    for f in files:
        lines = open(f, encoding="utf-8").read().splitlines()
        assert len(lines) % 2 == 0 and len(lines) // 2 <= 100
        for action, body in zip(lines[::2], lines[1::2]):
            a, d = json.loads(action), json.loads(body)
            assert a["index"]["_index"] == "accidents" and a["index"]["_id"] == d["doc_id"]
            assert d["location"] == {"lat": d["lat"], "lon": d["long"]}
            docs += 1
    assert docs == stats["written"]
    assert stats["read"] == cur.count()
    valid = cur.where(F.col("lat").between(-90, 90) & F.col("long").between(-180, 180))
    assert stats["valid"] == valid.count()
    assert stats["written"] == valid.select("Num_Acc").distinct().count()
    # Writing again replaces the documents instead of adding to them.
    search.write_bulk_files(cur, out, max_docs=100)
    assert search.read_bulk_documents(spark, out).count() == stats["written"]


def test_registered_table_counts_every_partition(spark, sf_small, scratch_dir):
    cur = reports.curated(spark, sf_small)
    folder = os.path.join(scratch_dir, "curated")
    curated_io.write_curated(cur, folder)
    name = catalog.register_external_table(spark, "roadlens_case", "acc", folder,
                                           schema_location=os.path.join(scratch_dir, "wh"))
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == cur.count()
    # Registering again is not an error and still sees every partition.
    catalog.register_external_table(spark, "roadlens_case", "acc", folder,
                                    schema_location=os.path.join(scratch_dir, "wh"))
    deps = {r.dep for r in spark.sql(f"SELECT DISTINCT dep FROM {name}").collect()}
    assert deps == {r.dep for r in cur.select("dep").distinct().collect()}


def test_year_scan_prunes_partitions(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "curated")
    curated_io.write_curated(reports.curated(spark, sf_small), folder)
    df = curated_io.scan_year(spark, folder, 2019)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(an" in plan
    assert {r.an for r in df.select("an").distinct().collect()} == {2019}


def test_stream_restart_adds_nothing(spark, sf_small, scratch_dir):
    paths = ingest.IngestPaths(os.path.join(scratch_dir, "landing"))
    stream = topics.read_topic_stream(spark, sf_small, file_filter="accident_messages.parquet")
    ingest.run_ingest(stream, paths)
    first = ingest.read_landed(spark, paths.raw).count()
    ingest.run_ingest(topics.read_topic_stream(spark, sf_small, file_filter="accident_messages.parquet"), paths)
    assert ingest.read_landed(spark, paths.raw).count() == first
    q = ingest.read_quarantine(spark, paths.quarantine).count()
    total = pd.read_parquet(os.path.join(sf_small, "accident_messages.parquet")).shape[0]
    assert first + q == total


def test_empty_topic_ends_with_no_rows(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(topic)
    paths = ingest.IngestPaths(os.path.join(scratch_dir, "landing"))
    ingest.run_ingest(topics.read_topic_stream(spark, topic), paths)
    assert ingest.read_landed(spark, paths.raw).count() == 0


def test_running_counts_survive_restart(spark, sf_small, scratch_dir):
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    def src():
        return topics.read_topic_stream(spark, sf_small, file_filter="accident_messages.parquet")

    stream_reports.start_running_counts(src(), out, ck).awaitTermination()
    first = {(r.dep, r.year): r.n for r in spark.read.parquet(out).collect()}
    stream_reports.start_running_counts(src(), out, ck).awaitTermination()
    assert {(r.dep, r.year): r.n for r in spark.read.parquet(out).collect()} == first


def test_curation_invariants(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "raw_accidents.parquet"))
    cur = jobs.curate_accidents(spark, sf_small)
    assert cur.count() == raw.count()
    assert sorted(r.Num_Acc for r in cur.select("Num_Acc").collect()) == sorted(
        r.Num_Acc for r in raw.select("Num_Acc").collect())
    for c in CATEGORICAL_CODES:
        sums = {r[0] for r in cur.select(F.aggregate(f"{c}_ohe", F.lit(0.0), lambda a, x: a + x)).collect()}
        assert sums <= {0.0, 1.0}
    assert cur.where(F.col("dep").isNull() | F.col("gps").isNull() | F.col("adr").isNull()
                     | F.col("com").isNull()).count() == 0
    assert cur.where("lat = 0 and long = 0").isEmpty()
    # Every observed latitude survives as degrees, written with a dot, a comma or scaled by 100,000.
    text = F.regexp_replace("lat", ",", ".")
    value = text.try_cast("double")
    degrees = F.when(F.abs(value) > 90, value / 100_000).otherwise(value)
    joined = (raw.where(text.rlike(r"^-?[0-9]+(\.[0-9]*)?$")).select("Num_Acc", degrees.alias("raw_lat"))
              .join(cur.select("Num_Acc", "lat"), "Num_Acc"))
    assert cur.where("abs(lat) > 90 or abs(long) > 180 or hrmn is null").count() == 0
    dup = raw.groupBy("Num_Acc").count().where("count > 1").select("Num_Acc")
    changed = joined.join(dup, "Num_Acc", "left_anti").where((F.col("raw_lat") != F.col("lat")) & (F.col("raw_lat") != 0)).count()
    assert changed == 0


def test_registration_follows_a_new_folder(spark, sf_small, scratch_dir):
    cur = reports.curated(spark, sf_small)
    first, second = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "two")
    curated_io.write_curated(cur, first)
    curated_io.write_curated(cur.limit(10), second)
    wh = os.path.join(scratch_dir, "wh2")
    catalog.register_external_table(spark, "roadlens_move", "acc", first, schema_location=wh)
    name = catalog.register_external_table(spark, "roadlens_move", "acc", second, schema_location=wh)
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 10
    assert os.path.isdir(first)


def test_combined_imputation_equals_the_separate_steps(spark, sf_medium):
    from roadlens.operators import impute
    from roadlens.sources.raw import read_raw_clean, type_raw

    typed = type_raw(read_raw_clean(spark, sf_medium)).withColumn("_row", F.monotonically_increasing_id())
    typed = typed.persist()
    together = {r._row: (r.lat, r.long, r.gps, r.adr, r.com, r.dep) for r in impute.impute_all(typed).collect()}
    coords = {r._row: (r.lat, r.long) for r in impute.impute_coordinates(typed).collect()}
    codes = {r._row: r.gps for r in impute.impute_code(typed).collect()}
    rest = {r._row: (r.adr, r.com, r.dep) for r in impute.impute_key(impute.fill_constants(typed)).collect()}
    def close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
        return a == b

    assert set(together) == set(coords)
    for k, got in together.items():
        want = (*coords[k], codes[k], *rest[k])
        assert all(close(a, b) for a, b in zip(got, want)), (got, want)


def test_landing_twice_replaces(spark, sf_small, scratch_dir):
    from roadlens.streaming import landing

    msgs = jobs.messages(spark, sf_small)
    out = os.path.join(scratch_dir, "raw")
    jobs.land_raw(landing.land_messages(msgs), out)
    first = {r.year: r["count"] for r in spark.read.parquet(out).groupBy("year").count().collect()}
    jobs.land_raw(landing.land_messages(msgs), out)
    again = {r.year: r["count"] for r in spark.read.parquet(out).groupBy("year").count().collect()}
    assert first == again and sum(first.values()) == landing.land_messages(msgs).count()


def test_export_reports_counts(spark, sf_small):
    docs = jobs.export_search_documents(spark, sf_small)
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_latest_raw_version_keeps_a_row_of_the_last_file(spark, sf_medium):
    import re

    raw = pd.read_parquet(os.path.join(sf_medium, "raw_accidents.parquet"))
    raw["seq"] = raw.batch_file.map(lambda f: int(re.search(r"part-([0-9]+)", f).group(1)))
    last = raw.groupby("Num_Acc").seq.max().to_dict()
    rows = {tuple(None if pd.isna(v) else v for v in r) for r in raw.drop(columns="seq").itertuples(index=False)}
    got = reports.latest_raw_version(spark, sf_medium).collect()
    assert len(got) == len(last)
    for r in got:
        assert int(re.search(r"part-([0-9]+)", r.batch_file).group(1)) == last[r.Num_Acc]
        assert tuple(r[c] for c in raw.columns if c != "seq") in rows


def test_latest_by_id_replay_gives_the_same_rows(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "latest")

    def run(ck):
        src = topics.read_topic_stream(spark, sf_small, file_filter="accident_messages.parquet")
        stream_reports.start_latest_by_id(src, out, os.path.join(scratch_dir, ck)).awaitTermination()
        return sorted(tuple(r) for r in stream_reports.read_latest_by_id(spark, out).collect())

    first = run("ck1")
    # A second consumer replays the whole topic into the same table.
    assert run("ck2") == first
    assert len(first) == len({r[0] for r in first})


def test_latest_by_id_over_many_batches_and_checkpoints(spark, scratch_dir):
    """Made-up messages: ids come back in later batches, some with an older time; one batch holds no usable message."""
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "latest")
    best = {}
    for n in range(11):
        rows = []
        for i in range(6):
            ts = datetime.datetime(2026, 3, 1 + (7 * n + i) % 20)
            who, value = f"{(n * i) % 9}", f'{{"Num_Acc": "{(n * i) % 9}", "an": {2000 + n}}}'
            rows.append(("accidents", i % 2, 10 * n + i, ts, "broken" if n == 4 else value))
            if n != 4:
                best[who] = max(best.get(who, ()), (ts, i % 2, 10 * n + i, value))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        # The second checkpoint reads the topic again from its start.
        check = os.path.join(scratch_dir, "first" if n < 7 else "second")
        stream_reports.start_latest_by_id(topics.read_topic_stream(spark, topic), out, check).awaitTermination()
        got = {r.Num_Acc: (r.msg_ts, r.msg_partition, r.msg_offset, r.value) for r in stream_reports.read_latest_by_id(spark, out).collect()}
        assert got == best
    runs = [os.path.relpath(f, out) for f in glob.glob(os.path.join(out, "*", "level=*"))]
    assert len({os.path.dirname(r) for r in runs}) == 2 and len(runs) == 3 + 3
