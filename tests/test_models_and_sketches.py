"""Classifiers checked against majority baselines; sketches checked against exact counts."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from roadlens.plans import jobs, reports


def _q(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("raw_accidents", "curated_accidents", "accident_severity"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _weighted_f1(pairs):
    labels = sorted({t for t, _ in pairs} | {p for _, p in pairs})
    n = len(pairs)
    total = 0.0
    for c in labels:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for t, _ in pairs if t == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        total += f1 * sup / n
    return total


@pytest.fixture(scope="module")
def severity_predictions(spark, sf_medium):
    return [(r.grav, r.prediction) for r in jobs.classify_severity(spark, sf_medium).collect()]


def test_severity_beats_majority(spark, sf_medium, severity_predictions):
    train = _q(sf_medium, """SELECT s.grav FROM curated_accidents c JOIN accident_severity s USING (Num_Acc)
                             WHERE s.grav IS NOT NULL AND right(c.Num_Acc, 1) NOT IN ('0', '1')""")
    major = Counter(g for (g,) in train).most_common(1)[0][0]
    acc = sum(t == p for t, p in severity_predictions) / len(severity_predictions)
    base_acc = sum(t == major for t, _ in severity_predictions) / len(severity_predictions)
    assert acc >= base_acc
    assert _weighted_f1(severity_predictions) >= _weighted_f1([(t, major) for t, _ in severity_predictions]) + 0.05


def test_lighting_beats_majority(spark, sf_medium):
    pred = [(r.lum, r.prediction) for r in jobs.classify_lighting(spark, sf_medium).collect()]
    train = _q(sf_medium, """SELECT lum FROM curated_accidents WHERE lum IS NOT NULL
                             AND right(Num_Acc, 1) NOT IN ('0', '1')""")
    major = Counter(x for (x,) in train).most_common(1)[0][0]
    acc = sum(t == p for t, p in pred) / len(pred)
    assert acc >= sum(t == major for t, _ in pred) / len(pred) + 0.05


def test_classification_metrics_laws(spark, sf_medium):
    rows = jobs.classification_metrics(spark, sf_medium).collect()
    assert [r.grav for r in sorted(rows, key=lambda r: r.grav)] == [1, 2, 3, 4]
    n = sum(r.support for r in rows)
    assert n == sum(r.predicted for r in rows)
    assert all(r.correct <= min(r.support, r.predicted) for r in rows)


def test_feature_importance_laws(spark, sf_medium):
    rows = jobs.feature_importance(spark, sf_medium).collect()
    assert sorted(r.feature for r in rows) == sorted(["lat", "long", "hour", "atm", "dep"])
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert all(r.importance >= 0 for r in rows)
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4, 5]


def test_tune_classifier_chooses_one(spark, sf_small):
    rows = jobs.tune_classifier(spark, sf_small).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(r.score for r in rows)
    assert [r for r in rows if r.chosen][0].score == best


def test_approx_distinct_ids_within_two_percent(spark, sf_medium):
    (exact, rows), = _q(sf_medium, "SELECT count(DISTINCT Num_Acc), count(*) FROM raw_accidents")
    r = reports.approx_distinct_accident_ids(spark, sf_medium).first()
    assert r.rows == rows
    assert abs(r.distinct_ids - exact) <= 0.02 * exact


def test_approx_distinct_communes(spark, sf_medium):
    exact = dict(_q(sf_medium, "SELECT dep, count(DISTINCT com) FROM curated_accidents GROUP BY dep"))
    got = {r.dep: r.distinct_communes for r in reports.approx_distinct_communes_by_department(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    for dep, n in exact.items():
        if n <= 100:
            assert got[dep] == n
        else:
            assert abs(got[dep] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf_medium):
    counts = dict(_q(sf_medium, """SELECT dep, count(*) FROM raw_accidents
                                   WHERE dep IS NOT NULL AND dep NOT IN ('nan', 'None') GROUP BY dep"""))
    total = sum(counts.values())
    got = {r.dep: r.est_n for r in reports.approx_top_departments(spark, sf_medium).collect()}
    for dep, n in counts.items():
        if n >= 0.02 * total:
            assert dep in got
        if n < 0.005 * total:
            assert dep not in got
    for dep, est in got.items():
        assert abs(est - counts[dep]) <= 0.005 * total


def test_approx_quantiles_rank_error(spark, sf_medium):
    vals = {}
    for dep, lat in _q(sf_medium, "SELECT dep, lat FROM curated_accidents WHERE lat IS NOT NULL AND NOT isnan(lat)"):
        vals.setdefault(dep, []).append(lat)
    rows = reports.approx_coordinate_quantiles(spark, sf_medium).collect()
    assert {r.dep for r in rows} == set(vals)
    for r in rows:
        xs = sorted(vals[r.dep])
        for p, v in ((0.1, r.lat_p10), (0.5, r.lat_p50), (0.9, r.lat_p90)):
            assert v in xs
            target = p * len(xs)
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


@pytest.mark.parametrize("model", ["logistic", "boosted"])
def test_other_lighting_models_predict_known_codes(spark, sf_small, model):
    from roadlens.operators import ml

    pred, _ = ml.classify_lighting(reports.curated(spark, sf_small), model=model)
    rows = pred.collect()
    train = {r.lum for r in reports.curated(spark, sf_small).where("lum IS NOT NULL").collect()}
    assert rows and all(r.prediction in train for r in rows)


def test_frequency_ranks_equal_a_sorted_count(spark):
    from roadlens.operators.features import frequency_ranks

    # Ties within and across prefixes, an empty text, texts shorter than the prefix, and nulls.
    values = ["75056"] * 3 + ["75101", "75100", "7", "", "é", "2A004", "2A004", "13055", "13055", None, None]
    ranks, k = frequency_ranks(spark.createDataFrame([(v,) for v in values], "com string"), "com")
    counts = Counter(v for v in values if v is not None)
    want = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}
    assert {r.com: r["index"] for r in ranks.collect()} == want
    assert k == len(want)
