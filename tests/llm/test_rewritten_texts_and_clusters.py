"""Texts cut and rearranged, and vectors clustered, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import centroids, fill_middle, repeated_bytes
from roadlens.llm.suffix_groups import suffix_array

SCHEMA = "doc_id long, text string, task long, n int, key string, kept int"


def _texts(rng: random.Random) -> list[str | None]:
    """Made-up texts that share sentences, with copies, repeated lines, wide characters, and empty and null ones."""
    lines = ["".join(rng.choice("abcd é\U0001f600\n") for _ in range(rng.randint(20, 90))) for _ in range(12)]
    mixed = ["".join(rng.choice(lines)[:rng.randint(5, 90)] for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return [*mixed, mixed[3], mixed[3], None, "", "x" * 500, "y" + "x" * 700, "a" * 49, "a" * 50, "a" * 50, "mark <S> inside", " "]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts(random.Random(4))))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, "x", 3) for i, t in rows], SCHEMA)


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 25))] + [0]
        assert list(suffix_array(text)) == sorted(range(len(text)), key=lambda i: text[i:])
        assert [text[i:i + 3] for i in suffix_array(text, 3)] == sorted(text[i:i + 3] for i in range(len(text)))
    assert list(suffix_array([])) == []


def _without_repeats(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Every text in turn, against the strings of those before it."""
    seen: set[bytes] = set()
    out = []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i:i + length] for i in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + length] = b"\1" * length
        seen.update(strings)
        out.append((len(data), [m.span() for m in re.finditer(b"\1+", gone)], bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize(("length", "task_bytes", "crowd"), [(50, 1 << 20, 10_000), (50, 1000, 1), (20, 3000, 3)])
def test_repeated_bytes_are_removed(spark, rows, length, task_bytes, crowd):
    """With a small ``crowd`` nearly all strings are grouped across the cluster, and the result stays the same."""
    got = repeated_bytes.remove_repeated_bytes(_frame(spark, rows), length, task_bytes=task_bytes, crowd=crowd).orderBy("doc_id").collect()
    assert [(r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got] == _without_repeats([t for _, t in rows], length)


def test_runs_around_a_common_phrase_are_told_apart():
    """Texts made up around one phrase: only those that share a whole string have to be compared."""
    rng = random.Random(8)
    phrase = "as everybody knows, "
    sides = [["".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(2)] for _ in range(200)]
    texts = [a + phrase + b for a, b in sides] + [sides[0][0] + phrase + "x" * 40, "y" * 40 + phrase + sides[1][1]]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    start, strings, gram, _, owner, *marks = repeated_bytes.string_runs(data, offsets, 50)
    order = np.argsort(gram, kind="stable")
    found = order[repeated_bytes.may_share(owner[order], gram[order], [m[order] for m in marks])]
    assert {0, 1, 200, 201} <= set(owner[found].tolist()) and len(set(owner[found].tolist())) < 10


def test_repeated_and_missing_ids_count_in_order(spark):
    rng = random.Random(2)
    a, b = ("".join(rng.choice("abc") for _ in range(60)) for _ in range(2))
    got = repeated_bytes.remove_repeated_bytes(_frame(spark, [(None, a), (5, b), (5, a), (5, a), (None, "z" * 60)])).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got)
    assert kept == sorted([(5, a), (5, ""), (5, b), (0, ""), (0, "z" * 60)])
    assert repeated_bytes.remove_repeated_bytes(_frame(spark, [(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_middles_move_to_the_end(spark, rows, unit):
    moved = fill_middle.fill_in_middle(_frame(spark, rows), unit)
    got = {r.doc_id: r for r in moved.withColumn("text", fill_middle.restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]" if unit == "words" else "(?s:.)", text)
        drawn = [int.from_bytes(hashlib.sha256(f"1:{i}".encode()).digest()[k:k + 4]) for k in (0, 4, 8, 12)]
        a, b = sorted(x % (len(units) + 1) for x in drawn[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        expected = ("plain", None, None, text)
        if text and "<S>" not in text and drawn[2] % 100 < 90:
            expected = (("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}") if drawn[3] % 100 < 20
                        else ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) == (len(units), *expected, text)
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(_frame(spark, rows).limit(0)).count() == 0


def test_positions_convert_both_ways():
    text = "aé\U0001f600b€€c"
    data, chars = np.frombuffer(text.encode(), np.uint8), np.arange(len(text) + 1)
    wide = fill_middle.WideCharacters(data)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert wide.to_bytes(chars).tolist() == places.tolist() and wide.to_chars(places).tolist() == chars.tolist()


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-40, 40, (400, 4)) / 32)]
    bad = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [math.nan] * 4), (903, []), (None, [1.0] * 4), (904, [math.inf] * 4)]
    df = spark.createDataFrame(vectors + bad + [vectors[7]], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(df, clusters=5, rounds=4, dimensions=4)

    rows = vectors + [vectors[7]]
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v in rows])
    start = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:5]
    middle = whole[start]
    for left in range(4, -1, -1):
        apart = ((whole[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if left:
            middle = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else middle[k] for k in range(5)])
    assert found.centroids == middle.tolist()
    assert sorted(map(tuple, found.members.collect())) == sorted((i, int(k), int(d[k])) for (i, _), k, d in zip(rows, nearest, apart))
    assert found.inertias == [int(apart[nearest == k, k].sum()) for k in range(5)]


def test_clusters_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 1e30]), (2, [0.5, -1e30])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in centroids.cluster_vectors(df, dimensions=2).members.collect()) == [0, 0]
    assert centroids.cluster_vectors(df.limit(0), dimensions=2).members.count() == 0
