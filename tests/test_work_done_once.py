"""Jobs pass over their input no more often, and hold no more of it in a task, than they need."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from roadlens.operators import ml
from roadlens.plans import jobs, reports
from roadlens.sources import curated as curated_io, source_files


def test_forests_train_on_prepared_rows(spark, sf_small, monkeypatch):
    """Features are prepared once for the whole grid, and nothing else is kept with them."""
    seen = []
    forest = ml._forest

    class Watched:
        def __init__(self, **settings):
            self.forest = forest(**settings)

        def fit(self, rows):
            seen.append(rows.columns)
            return self.forest.fit(rows)

    monkeypatch.setattr(ml, "_forest", Watched)
    scores = ml.tune_severity(reports.curated(spark, sf_small), reports.labels(spark, sf_small), trees_grid=(2, 3), depth_grid=(2,))
    assert seen == [["features", "label"]] * 2
    assert [s[:2] for s in scores] == [(2, 2), (3, 2)] and sum(s[3] for s in scores) == 1


def test_lines_are_unquoted_by_one_expression(spark):
    lines = spark.createDataFrame([("a.csv", 1, "an;adr"), ("a.csv", 2, '5;"x ""y"" ; z"'), ("a.csv", 3, ";")], "file_name string, line_no long, line string")
    rows = source_files.align_by_name(source_files.parsed_lines(lines))
    assert rows._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0].count("regexp_replace(") == 1
    assert [(r.an, r.adr, r.dep) for r in rows.orderBy("line_no").collect()] == [("5", 'x "y" ; z', None), (None, None, None)]


def test_combined_rows_are_read_once(spark, scratch_dir):
    """The result stands on its own: the source files may go on changing."""
    path = f"{scratch_dir}/caracteristique-2005.csv"
    for text in ("an;adr\n5;x\n", "an;adr\n6;y\n7;z\n"):
        with open(path, "w") as f:
            f.write(text)
        if text.startswith("an;adr\n5"):
            rows = jobs.combine_csv_files(spark, path, f"{scratch_dir}/out")
    assert [(r.an, r.adr) for r in rows.collect()] == [("5", "x")]


def test_large_departments_are_written_by_several_tasks(spark, sf_small, scratch_dir, monkeypatch):
    monkeypatch.setattr(curated_io, "ROWS_PER_TASK", 10)
    rows = reports.curated(spark, sf_small).withColumns({"an": F.lit(2019), "dep": F.lit("75")}).limit(200)
    curated_io.write_curated(rows, f"{scratch_dir}/out", key_counts=curated_io.key_counts(rows))
    assert len(glob.glob(os.path.join(scratch_dir, "out", "an=2019", "dep=75", "*.parquet"))) > 8
    assert curated_io.read_curated(spark, f"{scratch_dir}/out").count() == 200
