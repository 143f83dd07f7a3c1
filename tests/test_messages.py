"""Message decoding, landing and stream reports checked against a brute-force Python decoder."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from roadlens.plans import jobs
from roadlens.schema import CANONICAL_COLUMNS
from roadlens.sources import topics
from roadlens.streaming import reports as stream_reports


class _Num(str):
    """A JSON number kept as the text it was written with."""


def _decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=_Num, parse_int=_Num,
                         parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v, strip_suffix: bool):
    if v is None:
        return None
    if isinstance(v, _Num):
        return v[:-2] if strip_suffix and v.endswith(".0") else str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _year_text(an):
    if an is None:
        return "0"
    try:
        x = float(an)
    except ValueError:
        return "0"
    if math.isnan(x) or math.isinf(x):
        return "0"
    return str(int(x))


def _pad(s, width=4):
    return s if len(s) >= width else s.rjust(width, "0")


def _landed(obj):
    row = {c: _text(obj.get(c), True) for c in CANONICAL_COLUMNS}
    row["an"] = _year_text(row["an"])
    row["hrmn"] = "0000" if row["hrmn"] is None else _pad(re.sub("[^0-9]", "", row["hrmn"]))
    row["com"] = "0000" if row["com"] is None else _pad(row["com"])
    row["year"] = int(row["an"])
    return row


@pytest.fixture(scope="module")
def topic(sf_medium):
    return pd.read_parquet(os.path.join(sf_medium, "accident_messages.parquet"))


def test_decode_messages_keeps_number_text(spark, sf_medium, topic):
    want = {}
    for p, o, v in zip(topic.msg_partition, topic.msg_offset, topic.value):
        obj = _decode(v)
        if obj is not None:
            want[(int(p), int(o))] = tuple(_text(obj.get(c), False) for c in CANONICAL_COLUMNS)
    got = {(r.msg_partition, r.msg_offset): tuple(r[c] for c in CANONICAL_COLUMNS)
           for r in jobs.decode_messages(spark, sf_medium).collect()}
    assert got == want


def test_stream_ingest_and_quarantine_partition_the_topic(spark, sf_medium, topic):
    landed = [_landed(o) for o in map(_decode, topic.value) if o is not None]
    want = sorted((tuple(r[c] for c in (*CANONICAL_COLUMNS, "year")) for r in landed), key=repr)
    got = sorted((tuple(r) for r in jobs.ingest_accident_stream(spark, sf_medium).collect()), key=repr)
    assert got == want
    bad = sorted((int(p), int(o)) for p, o, v in zip(topic.msg_partition, topic.msg_offset, topic.value)
                 if _decode(v) is None)
    got_bad = sorted((r.msg_partition, r.msg_offset)
                     for r in jobs.ingest_quarantine(spark, sf_medium).collect())
    assert got_bad == bad


def test_batch_landing_counts_per_year(spark, sf_medium, topic):
    years = pd.Series([_landed(o)["year"] for o in map(_decode, topic.value) if o is not None])
    want = years.value_counts().to_dict()
    got = {r.year: r.rows for r in jobs.land_raw_by_year(spark, sf_medium).collect()}
    assert got == want


def test_stream_department_year_counts(spark, sf_medium, topic):
    rows = [_landed(o) for o in map(_decode, topic.value) if o is not None]
    want = pd.DataFrame(rows).groupby(["dep", "year"], dropna=False).size().to_dict()
    want = {(None if isinstance(d, float) else d, y): n for (d, y), n in want.items()}
    got = {(r.dep, r.year): r.n for r in jobs.stream_department_year_counts(spark, sf_medium).collect()}
    assert got == want


def test_stream_late_messages(spark, sf_medium, topic):
    want = {}
    for p, g in topic.sort_values(["msg_partition", "msg_offset"]).groupby("msg_partition"):
        seen, decoded, late, lag = None, 0, 0, 0
        for v in g.value:
            obj = _decode(v)
            if obj is None:
                continue
            y = _landed(obj)["year"]
            decoded += 1
            if y >= 1 and seen is not None and seen > y:
                late += 1
                lag = max(lag, seen - y)
            seen = y if seen is None else max(seen, y)
        want[int(p)] = (decoded, late, lag)
    got = {r.msg_partition: (r.decoded, r.late, r.max_lag)
           for r in jobs.stream_late_messages(spark, sf_medium).collect()}
    assert got == want


def test_late_totals_over_many_batches_keep_two_snapshots(spark, sf_small, scratch_dir):
    """The topic in five files, one per batch, each with later offsets than the one before."""
    whole = pq.read_table(os.path.join(sf_small, "accident_messages.parquet"))
    part = pd.qcut(whole.column("msg_offset").to_numpy(), 5, labels=False, duplicates="drop")
    folder, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "late")
    os.makedirs(folder)
    for i in range(5):
        pq.write_table(whole.filter(part == i), os.path.join(folder, f"{i}.parquet"))
        os.utime(os.path.join(folder, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stream = topics.read_topic_stream(spark, folder, max_files_per_trigger=1)
    query = stream_reports.start_late_tracker(stream, out, os.path.join(scratch_dir, "checkpoint"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 4
    assert sorted(n for n in os.listdir(out) if n.startswith("slot")) == ["slot=0", "slot=1"]
    assert {tuple(r) for r in stream_reports.read_late_report(spark, out).collect()} == {
        tuple(r) for r in jobs.stream_late_messages(spark, sf_small).collect()}


def test_stream_latest_by_id(spark, sf_medium, topic):
    best = {}
    for p, o, ts, v in zip(topic.msg_partition, topic.msg_offset, topic.msg_ts, topic.value):
        obj = _decode(v)
        if obj is None:
            continue
        key = _text(obj.get("Num_Acc"), True)
        if key is None:
            continue
        rank = (ts, int(p), int(o))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, v)
    got = {r.Num_Acc: ((pd.Timestamp(r.msg_ts), r.msg_partition, r.msg_offset), r.value)
           for r in jobs.stream_latest_by_id(spark, sf_medium).collect()}
    assert set(got) == set(best)
    for k, (rank, v) in best.items():
        assert got[k][1] == v
        assert got[k][0][1:] == rank[1:]


def test_message_audit(spark, sf_medium, topic):
    seen = set()
    want = {}
    for p, o, v in sorted(zip(topic.msg_partition, topic.msg_offset, topic.value), key=lambda t: (t[0], t[1])):
        m = want.setdefault(int(p), [0, 0, 0, 0, 0])
        m[0] += 1
        if v is None:
            m[1] += 1
        elif _decode(v) is None:
            m[2] += 1
        else:
            m[3] += 1
            if v in seen:
                m[4] += 1
        if v is not None:
            seen.add(v)
    got = {r.msg_partition: [r.messages, r.null_values, r.malformed, r.decoded, r.repeats]
           for r in jobs.message_audit(spark, sf_medium).collect()}
    assert got == want


def test_late_arrivals_across_blocks_and_batches(spark):
    from roadlens.streaming.reports import LATE_STATE, late_arrivals

    # Years per offset of one partition, split over two batches and blocks of three offsets.
    years = [2010, 2012, 2011, 0, 2015, 2009, 2016, 2014, 2016, 2013]
    rows = [(0, i, y) for i, y in enumerate(years)]
    schema = "msg_partition int, msg_offset long, year int"
    first = late_arrivals(spark.createDataFrame(rows[:6], schema), spark.createDataFrame([], LATE_STATE), block=3)
    second = late_arrivals(spark.createDataFrame(rows[6:], schema), first, block=3).first()
    seen, late, lag = None, 0, 0
    for y in years:
        if y >= 1 and seen is not None and seen > y:
            late, lag = late + 1, max(lag, seen - y)
        seen = y if seen is None else max(seen, y)
    assert (second.decoded, second.late, second.max_lag) == (len(years), late, lag)
