"""Source-file parsing checked against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from roadlens.plans import jobs
from roadlens.schema import CANONICAL_COLUMNS


def _brute_force(tables_dir: str):
    lines = pd.read_parquet(os.path.join(tables_dir, "source_lines.parquet"))
    good, bad, dialects = [], [], {}
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        head = g[g.line_no == 1].line.iloc[0]
        sep = ";" if ";" in head else ","
        header = next(csv.reader([head], delimiter=sep))
        data = g[(g.line_no > 1) & (g.line != "")]
        dialects[name] = (sep, header, len(data))
        for line_no, line in zip(data.line_no, data.line):
            fields = next(csv.reader([line], delimiter=sep))
            if len(fields) != len(header):
                reason = "too_many_fields" if len(fields) > len(header) else "too_few_fields"
                bad.append((name, int(line_no), line, len(fields), len(header), reason))
                continue
            row = {}
            for c in CANONICAL_COLUMNS:
                v = fields[header.index(c)] if c in header else None
                row[c] = None if v == "" else v
            good.append((name, int(line_no), row, fields, header))
    return good, bad, dialects


@pytest.fixture(scope="module")
def expected(sf_medium):
    return _brute_force(sf_medium)


def test_prepare_sources_matches_csv_module(spark, sf_medium, expected):
    good, _, _ = expected
    got = jobs.prepare_sources(spark, sf_medium).collect()
    assert len(got) == len(good)
    want = {(f, n): row for f, n, row, _, _ in good}
    for r in got:
        row = want[(r.file_name, r.line_no)]
        assert tuple(r[c] for c in CANONICAL_COLUMNS) == tuple(row[c] for c in CANONICAL_COLUMNS)


def test_quarantine_matches_csv_module(spark, sf_medium, expected):
    _, bad, _ = expected
    got = jobs.quarantine_malformed_lines(spark, sf_medium).collect()
    assert sorted(tuple(r) for r in got) == sorted(bad)


def test_every_data_line_is_cleaned_or_quarantined(spark, sf_medium, expected):
    good, bad, dialects = expected
    assert len(good) + len(bad) == sum(d[2] for d in dialects.values())


def test_dialects(spark, sf_medium, expected):
    _, _, dialects = expected
    got = {r.file_name: (r.separator, list(r.header), r.data_lines)
           for r in jobs.detect_file_dialects(spark, sf_medium).collect()}
    assert got == {k: (s, h, n) for k, (s, h, n) in dialects.items()}


def test_union_by_name_columns(spark, sf_medium, expected):
    good, _, dialects = expected
    order, files, rows = [], {}, {}
    per_file_good = pd.Series([f for f, *_ in good]).value_counts().to_dict()
    for name in sorted(dialects):
        header = dialects[name][1]
        for h in header:
            if h not in order:
                order.append(h)
        for h in set(header):
            files[h] = files.get(h, 0) + 1
            rows[h] = rows.get(h, 0) + per_file_good.get(name, 0)
    got = {r.column_name: (r.position, r.n_files, r.data_rows)
           for r in jobs.union_by_name_columns(spark, sf_medium).collect()}
    assert got == {h: (i + 1, files[h], rows[h]) for i, h in enumerate(order)}


def test_conform_columns_by_position(spark, sf_medium, expected):
    good, _, _ = expected
    want = sorted(
        (f, n, tuple(None if v == "" else v for v in fields[:16]))
        for f, n, _, fields, header in good if len(header) > 16)
    got = sorted((r.file_name, r.line_no, tuple(r[c] for c in CANONICAL_COLUMNS))
                 for r in jobs.conform_columns(spark, sf_medium).collect())
    assert got == want


def test_drop_row_at_middle_and_past_end(spark, sf_medium, expected):
    good, _, _ = expected
    ordered = sorted(good, key=lambda g: (g[0].encode(), g[1]))
    p = len(ordered) // 2
    got = jobs.drop_row_at(spark, sf_medium, p).collect()
    f, n, row, fields, _ = ordered[p]
    assert [(r.file_name, r.line_no, r.first_field) for r in got] == [(f, n, fields[0])]
    assert jobs.drop_row_at(spark, sf_medium, len(ordered)).count() == 0


def test_csv_round_trip_keeps_values(spark, sf_medium):
    cleaned = {(r.file_name, r.line_no): r for r in jobs.cleaned_sources(spark, sf_medium).collect()}
    back = jobs.cleaned_csv_roundtrip(spark, sf_medium).collect()
    assert len(back) == len(cleaned)
    for r in back:
        src = cleaned[(r.file_name, r.line_no)]
        for c in CANONICAL_COLUMNS:
            v = src[c]
            if v is not None:
                v = v.encode("latin-1", errors="replace").decode("latin-1")
            assert r[c] == v, (c, r[c], v)


def test_read_source_files_decodes_latin1_and_numbers_lines(spark, scratch_dir):
    from roadlens.sources.source_files import align_by_name, parsed_lines, read_source_files

    # Two small yearly files made up for the test: a `;` file with an accent and a quoted
    # separator, and a `,` file with its columns in another order.
    with open(os.path.join(scratch_dir, "caracteristique-2019-000.csv"), "wb") as f:
        f.write("Num_Acc;adr;dep\n1;allée;75\n2;\"x;y\";2A\n".encode("latin-1"))
    with open(os.path.join(scratch_dir, "caracteristique-2005-000.csv"), "wb") as f:
        f.write("dep,Num_Acc\n01,3\n".encode("latin-1"))
    lines = read_source_files(spark, os.path.join(scratch_dir, "*.csv"))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("caracteristique-2005-000.csv", 1, "dep,Num_Acc"), ("caracteristique-2005-000.csv", 2, "01,3"),
                   ("caracteristique-2019-000.csv", 1, "Num_Acc;adr;dep"),
                   ("caracteristique-2019-000.csv", 2, "1;allée;75"),
                   ("caracteristique-2019-000.csv", 3, '2;"x;y";2A')]
    rows = {r.Num_Acc: (r.adr, r.dep) for r in align_by_name(parsed_lines(lines)).collect()}
    assert rows == {"1": ("allée", "75"), "2": ("x;y", "2A"), "3": (None, "01")}


def test_row_ordinal_across_many_blocks(spark, sf_medium, expected):
    from roadlens.sources.source_files import with_ordinal

    good, _, _ = expected
    rows = jobs.cleaned_sources(spark, sf_medium)
    got = {(r.file_name, r.line_no): r._ordinal for r in with_ordinal(rows, block=7).collect()}
    ordered = sorted(((f, n) for f, n, *_ in good), key=lambda k: (k[0].encode(), k[1]))
    assert got == {k: i for i, k in enumerate(ordered)}


def test_results_do_not_depend_on_partition_count(spark, sf_medium):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append((
                sorted(tuple(r) for r in jobs.union_by_name_columns(spark, sf_medium).collect()),
                sorted(tuple(r) for r in jobs.drop_row_at(spark, sf_medium, 1000).collect()),
            ))
        assert runs[0] == runs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_read_source_files_numbers_lines_across_splits(spark, scratch_dir):
    from roadlens.sources.source_files import read_source_files

    # A file made up for the test, long enough to be cut into many small splits.
    path = os.path.join(scratch_dir, "caracteristique-2010-000.csv")
    lines = ["Num_Acc;adr"] + [f"{i};rue {i}" for i in range(1, 3001)]
    with open(path, "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.line) for r in read_source_files(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_ingest_from_source_files_applies_landing_rules(spark, sf_medium, expected):
    import re

    good, _, _ = expected

    def year_text(v):
        try:
            return str(int(float(v)))
        except (TypeError, ValueError):
            return "0"

    def pad(v):
        return v if len(v) >= 4 else v.rjust(4, "0")

    want = []
    for _, _, row, _, _ in good:
        r = dict(row)
        r["an"] = year_text(r["an"])
        r["hrmn"] = "0000" if r["hrmn"] is None else pad(re.sub("[^0-9]", "", r["hrmn"]))
        r["com"] = "0000" if r["com"] is None else pad(r["com"])
        want.append(tuple(r[c] for c in CANONICAL_COLUMNS) + (int(r["an"]),))
    got = [tuple(r) for r in jobs.ingest_from_source_files(spark, sf_medium).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
