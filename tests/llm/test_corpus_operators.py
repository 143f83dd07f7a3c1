"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import json
import os
import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import (block_names, kd_shards, mixing, near_duplicates, pieces, pivot_search, queries, token_spans,
                          tool_calls, toxicity)
from roadlens.llm.words import packed, unpacked
from roadlens.runtime import SHUFFLE_CLEANUP, saved

SCHEMA = "doc_id long, text string, source string, extra string, count long"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeö") for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, odd spaces, very long, empty and null ones; sources with ties and null."""
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (3, 20, 60, 200, 400)]
    near = [" ".join(w if i % 150 else "new" for i, w in enumerate(t.split(" "))) for t in texts[3:]]
    odd = ["", None, " ", "a", "A", "one\ttwo  three\n\nfour ▁ \U0001f600 end ", "x" * 20_000, _text(rng, 9_000)]
    every = texts + near + odd + texts[1:3] + ["", None]
    return [(i, t, ["b", "a", None][i % 3], "x", i) for i, t in enumerate(every)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_rows_count_and_one_of_them_stays(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "a"), (None, None), (None, ""), (3, "b")]
    got = block_names.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 2, 5, False), (0, 2, 5, False), (1, 2, 5, False), (2, 2, 5, False), (2, 2, 5, True), (3, 3, 1, True)]


@pytest.mark.parametrize("bits", [64, 2])
def test_names_agree_exactly_for_equal_texts(docs, rows, bits):
    """With two fingerprint bits nearly all blocks clash, and contents must tell them apart."""
    got = {r.doc_id: (r.blocks, r.name) for r in block_names.text_names(docs, block_bytes=64, fingerprint_bits=bits).collect()}
    assert len(got) == len(rows)
    for a, b in combinations(rows, 2):
        assert (got[a[0]] == got[b[0]]) == ((a[1] or "") == (b[1] or ""))


def test_largest_id_of_equal_texts_stays(docs, rows, empty):
    result = {r.doc_id: r for r in block_names.exact_duplicates(docs).collect()}
    for i, text, *_ in rows:
        group = [j for j, other, *_ in rows if (other or "") == (text or "")]
        assert (result[i].keep_id, result[i].group_size, result[i].kept) == (max(group), len(group), i == max(group))
    assert block_names.exact_duplicates(empty).count() == 0


def _components(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert got == _components(rows, 4, 80)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_signatures_lose_hardly_any_similar_pair():
    """At a similarity of 0.8 each position differs with a chance of 0.2."""
    n = near_duplicates.POSITIONS
    assert sum(comb(n, k) * 0.2 ** k * 0.8 ** (n - k) for k in range(near_duplicates.MOST_DIFFERENT + 1, n + 1)) < 1e-6


def test_near_duplicates_of_real_texts(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, sf_small).collect()}
    assert got == _components(rows, 4, 80)


def test_mix_meets_targets(spark, sf_small, docs, empty):
    result = queries.document_mix(spark, sf_small)
    bad = result.where("taken > 2 * size or taken % greatest(size, 1) != 0 or target > 2 * source_size + 1e-6")
    assert bad.isEmpty() and result.exceptAll(queries.document_mix(spark, sf_small)).isEmpty()
    sources = (result.join(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "source"), "doc_id")
               .groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect())
    assert sum(r.target for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    assert all(abs(r.taken - r.target) <= max(20, 0.02 * r.target) for r in sources)
    assert mixing.mix_sources(docs, (3, 1, 2), 1.5).count() == docs.count()
    assert mixing.mix_sources(empty, (3, 1, 2), 1.5).count() == 0


def test_knapsack_reaches_the_nearest_sum():
    rng = np.random.default_rng(1)
    for _ in range(50):
        size = np.unique(rng.integers(1, 40, 5))[::-1]
        free, budget = rng.integers(0, 4, len(size)), int(rng.integers(0, 150))
        sums = {0}
        for s, n in zip(size, free):
            sums = {x + int(s) * k for x in sums for k in range(n + 1)}
        take = mixing.fit_lengths(size, free, budget)
        assert (take <= free).all() and int((take * size).sum()) == max(x for x in sums if x <= budget)


def test_every_text_survives_encoding(docs, rows):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model)
    assert encoded.where("not round_trip").isEmpty()
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t, *_ in rows}


def test_pieces_are_those_of_the_library(spark, sf_small):
    """Word by word, since the library also changes white space and some characters."""
    with open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    own, library = pieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    words = sorted({w for t in texts for w in t.split() if library.normalize(w) == pieces.SPACE + w and len(w) < 200})
    words += ["a" * 300, "internationalisation", "strasse\U0001f600\U0001f600x", "0123456789" * 5]
    assert len(words) > 1000
    assert [own.encode(w).tolist() for w in words] == library.encode(words)
    plain = " ".join(words[:2000])
    assert own.encode(plain).tolist() == library.encode(plain)


def test_shards_hold_near_equal_bytes(spark, sf_medium, docs, empty):
    result = queries.document_shards(spark, sf_medium)
    shards = result.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"),
                                         F.count_distinct("slot").alias("slots")).collect()
    sizes = [r.bytes for r in shards]
    assert len(shards) == 8 and max(sizes) < 1.05 * min(sizes)
    assert all(r.last + 1 == r.n == r.slots for r in shards)
    small = kd_shards.shard_documents(docs, {"count": F.col("count")}, target_bytes=20_000)
    assert small.count() == docs.count()
    assert kd_shards.shard_documents(empty, {"count": F.col("count")}, shards=4).count() == 0


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 8]) for i in range(300)]
    bad = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, []), (None, [1.0] * 8), vectors[3]]
    df = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in pivot_search.top_products(df, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    for q in range(0, 300, 50):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in order]
    assert len(got) == 30


@pytest.mark.parametrize("rule", token_spans.RULES)
def test_section_tokens_add_up(docs, rows, rule):
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = token_spans.TokenLengths(path).encoding
    got = {r.doc_id: r.n for r in token_spans.tokens_by_section(docs, path, rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {i: len(encoding.encode_ordinary(t or "")) for i, t, *_ in rows}


def test_tokens_over_a_border_follow_the_rule():
    lengths, ends = np.array([3, 4, 2]), np.array([4, 9])
    assert token_spans.section_tokens(lengths, ends, "start").tolist() == [2, 1]
    assert token_spans.section_tokens(lengths, ends, "most").tolist() == [1, 2]


@pytest.mark.parametrize("values", [[5], [-3, 70_000, 9], [-2**63, 2**63 - 1], [7, 7, 1 << 40]])
def test_packed_values_come_back(values):
    values = np.array(values)
    data = packed(values, np.array([0, len(values)]))[0].as_py()
    assert unpacked(data, len(values)).tolist() == values.tolist()


def test_shuffle_cleanup_holds_for_one_write_only(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    rows = saved(spark.range(9).groupBy((F.col("id") % 3).alias("k")).count(), "test", free_shuffles=True)
    assert sorted(map(tuple, rows.collect())) == [(0, 3), (1, 3), (2, 3)]
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == before


def test_toxic_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hit, wrong, toxic, clean = scored.select(F.sum(F.col("predicted") * F.col("toxic")), F.sum(F.col("predicted") * (1 - F.col("toxic"))),
                                             F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    assert hit > 0.85 * toxic and wrong < 0.01 * clean and docs.count() > 0


def test_rare_insults_are_learned(spark):
    """Made-up words, each in five of 1,000 toxic texts and in no clean one."""
    names = ["".join("bdfgklmnprstvz"[i // 14 ** k % 14] + "aeiou"[(i + k) % 5] for k in range(3)) for i in range(2000)]
    toxic = [(f"you {' '.join(names[(i + 200 * k) % 600] for k in range(3))} {'x' * (i // 600 + 1)}", 1) for i in range(1000)]
    clean = [(f"we {'y' * 3}{name}", 0) for name in names]
    terms = toxicity.fit_lexicon(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    used = [n for n in names[:600] if sum(n in t.split(" ") for t, _ in toxic) >= 5]
    assert len(used) > 500 and set(used) <= set(terms)


def test_misspelled_and_quoted_terms():
    """Made-up sentences around one insult."""
    lexicon = toxicity.Lexicon({"idiot": 3.0, "scum": 2.0, "mor*": 1.0})
    assert [lexicon.match(w) for w in ("idiot", "idoit", "idi0t", "idot", "scun", "moral", "clear")] == [
        (3.0, 0.0), (0.0, 0.0), (0.0, 3.0), (0.0, 3.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]
    import pyarrow as pa
    plain, said, none = toxicity.text_features(lexicon, pa.array(["you idiot!", 'he said "you idiot" twice', None]))
    assert plain[0] > 0 and plain[2] == 0 and said[0] == 0 and said[2] > 0 and not none.any()


def test_quotations_are_told_over_long_lines():
    """Made-up lines: an insult deep inside a quotation, and one between two quotations."""
    import pyarrow as pa
    long = "and so on " * 40
    texts = [f'he said "{long} idiot {long}" twice', f'"{long}" you idiot "{long}"', f"„{long}“ you idiot „{long}“ “x”", f'"\nidiot "']
    found = toxicity.text_features(toxicity.Lexicon({"idiot": 3.0}), pa.array(texts))
    assert [(f[0] > 0, f[2] > 0) for f in found] == [(False, True), (True, False), (True, False), (True, False)]


def test_stages_keep_rows_without_id_and_one_of_repeated_rows(spark):
    rng = random.Random(8)
    a, b, c, d, e, f = (_text(rng, 40) for _ in range(6))
    rows = [(1, a, "a"), (1, a, "a"), (None, b, "a"), (None, c, "a"), (None, a, "a"), (2, d, "a"), (2, e, "b"), (3, f, "c"), (4, f"{f} end", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(map(str, once.collect())) == sorted(map(str, docs.where("doc_id is not null or text != '%s'" % a).distinct().collect()))
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    assert sorted(r.text for r in apart.collect()) == sorted([a, b, c, d, e, f])
    # The first source gives half of 360 words: four documents of 40 words, one of them twice.
    mixed = [r.text for r in corpus_pipeline.mix(spark, apart, "").where("source = 'a'").collect()]
    assert set(mixed) == {a, b, c, d} and len(mixed) == 5


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls: a chain, a cycle, missing and mistyped arguments, broken JSON and null ids."""
    calls = [(1, 5, "c", "add", '{"b":2, "a":{"$result":"b"}}'), (1, 3, "b", "add", '{"a":1,"b":{"$result":"a"}}'), (1, 1, "a", "add", '{"b":1,"a":1}'),
             (2, 1, "x", "add", '{"a":{"$result":"y"},"b":1}'), (2, 2, "y", "add", '{"a":{"$result":"x"},"b":1}'),
             (3, 1, "m", "add", '{"a":"1","z":1}'), (3, 2, "n", "add", "{broken"), (3, 3, "o", "none", "{}"), (3, 4, None, "add", "{}")]
    results = [(1, 2, "a", 'r "1"'), (1, 4, "b", "r2"), (1, 4, "b", "r2"), (9, 1, "a", "lost")]
    parameters = spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "integer", True)], "tool string, name string, kind string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), parameters).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (2, "no result"), (2, "x"): (None, "cycle"), (2, "y"): (None, "cycle"),
        (3, "m"): (0, "invalid arguments"), (3, "n"): (0, "invalid arguments"), (3, "o"): (0, "invalid arguments")}
    assert got[1, "a"].message == '{"arguments":{"a":1,"b":1},"id":"a","result":"r \\"1\\"","tool":"add"}'
    assert got[3, "m"].errors == ["missing b", "not a integer: a", "unknown z"]


def test_call_ids_may_hold_quotes_and_backslashes(spark):
    """Made-up calls that need one another, also from within a list."""
    ids = ["a\"b", "c\\", "d\\\"e", "ü\n"]
    calls = [(1, i, name, "f", json.dumps({"x": [{"$result": ids[i - 1]}] if i else '{"$result":"c"}'})) for i, name in enumerate(ids)]
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("f", "x", "array", True)], "tool string, name string, kind string, required boolean")
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"), none, parameters).collect()
    assert {r.call_id: r.step for r in got} == {name: i for i, name in enumerate(ids)}
