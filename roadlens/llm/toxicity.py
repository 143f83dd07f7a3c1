"""Toxicity of documents from a learned lexicon, matched despite misspellings and read in context.

The lexicon is learned from labelled documents: words and word beginnings that toxic ones use far more
often. It is kept as a trie; a Levenshtein automaton of each candidate word runs over the trie and so finds all
terms within one edit. Matches are summed over windows of neighbouring words, apart for
words inside quotation marks, and a logistic model learned on other labelled documents turns the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadlens.llm.words import lower_ascii, text_bytes, word_spans
from roadlens.runtime import saved

# Labelled documents read for the lexicon and for the logistic model, at most, of either label.
FIT_DOCUMENTS = 5_000
# Toxic texts that must have a term before it counts as evidence.
LEAST_TEXTS = 3
# Natural logarithm of how many times more often toxic documents must use a term.
LEAST_WEIGHT = 3.0
STEMS = (4, 5)
FUZZY_LETTERS = 5
WINDOW = 10
FEATURES = ["_abuse", "_window", "_quoted", "_misspelled", "_density"]
_LETTERS = r"[a-z\x{80}-\x{10FFFF}]+"
_SLOTS = 1 << 20
_CLOSING = {a.encode(): b.encode() for a, b in ('""', "“”", "«»", "„“")}
_MARKS = re.compile("[\"]|“|”|«|»|„".encode())


class Lexicon:
    """Weighted terms as a trie. A term that ends in ``*`` also stands for all longer words."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        self.cache: dict[bytes, tuple[float, float]] = {}
        self.likely = np.zeros((4, _SLOTS), dtype=bool)
        for term, weight in terms.items():
            word, node = term.rstrip("*"), self.root
            for c in word:
                node = node.setdefault(c, {})
            node["stem" if term.endswith("*") else "word"] = weight
            self._expect(word, term.endswith("*"))

    def _expect(self, word: str, stem: bool) -> None:
        """Note the word ends by which a match can be told.

        An edit after a term's third letter leaves its first three alone, any other its last three (of five letters, two).
        """
        data = word.encode()
        if stem:
            self.likely[0, _slot(_code(data[:4], 0))] = True
            return
        fuzzy = len(word) >= FUZZY_LETTERS
        tail = 3 if len(word) > FUZZY_LETTERS else 2
        for size in range(max(len(data) - 4, 1), len(data) + 5) if fuzzy else [len(data)]:
            self.likely[1, _slot(_code(data[:3], size))] = True
            if fuzzy:
                self.likely[tail, _slot(_code(data[-tail:], size))] = True

    def candidates(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Indexes of the words that may match; all others cannot."""
        wide = np.concatenate([np.zeros(4, np.uint8), data, np.zeros(4, np.uint8)]).astype(np.uint64)
        size = (ends - starts).astype(np.uint64) << np.uint64(32)
        b = [wide[starts + 4 + i] << np.uint64(8 * i) for i in range(4)]
        three = b[0] | b[1] | b[2]
        last = [wide[ends + 3 - i] for i in range(3)]
        two = last[1] | last[0] << np.uint64(8)
        tail = last[2] | last[1] << np.uint64(8) | last[0] << np.uint64(16)
        return np.flatnonzero(self.likely[0, _slot(three | b[3])] | self.likely[1, _slot(three | size)]
                              | self.likely[2, _slot(two | size)] | self.likely[3, _slot(tail | size)])

    def match(self, word: str) -> tuple[float, float]:
        """Weight of the term that ``word`` is or begins with, and of the best one an edit away."""
        exact, near = 0.0, 0.0
        at: dict[str, int] = {}
        for i, c in enumerate(word):
            at[c] = at.get(c, 0) | 1 << i
        whole, last = (2 << len(word)) - 1, 1 << len(word)
        # The automaton's state after a trie path: bit i tells that the word's first i letters are matched,
        # without an edit in the first number and with at most one in the second.
        stack = [(self.root, 1, 3 if len(word) >= FUZZY_LETTERS - 1 else 0, 0)]
        while stack:
            node, same, edited, depth = stack.pop()
            for c, child in node.items():
                if len(c) > 1:
                    if same and (c == "stem" or same & last):
                        exact = max(exact, child)
                    elif c == "word" and edited & last and depth >= FUZZY_LETTERS:
                        near = max(near, child)
                    continue
                here = at.get(c, 0)
                after = (same & here) << 1
                loose = ((edited & here) << 1 | same | same << 1 | after << 1) & whole if edited else 0
                if after or loose:
                    stack.append((child, after, loose, depth + 1))
        return exact, 0.0 if exact else near

    def weight(self, word: bytes) -> tuple[float, float]:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) > 500_000:
                self.cache.clear()
            found = self.cache[word] = self.match(word[:400].decode(errors="ignore"))
        return found


def _code(part: bytes, size: int) -> np.ndarray:
    return np.array(int.from_bytes(part, "little") | size << 32, np.uint64)


def _slot(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def quotations(line: bytes) -> np.ndarray:
    """For every byte of a line, whether it stands between quotation marks; a mark without its partner counts for nothing."""
    inside = np.zeros(len(line), dtype=bool)
    opened: dict[bytes, int] = {}
    for found in _MARKS.finditer(line):
        mark = found.group()
        if mark in opened:
            inside[opened.pop(mark):found.start()] = True
        elif mark in _CLOSING:
            opened.setdefault(_CLOSING[mark], found.end())
    return inside


def text_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero where no word matches."""
    data, offsets = text_bytes(texts)
    low = lower_ascii(data)
    letters = ((low >= 97) & (low <= 122)) | (low >= 128)
    starts, ends, first = word_spans(np.where(letters, low, np.uint8(32)), offsets)
    out = np.zeros((len(texts), len(FEATURES)))
    hits: dict[int, list[tuple[int, float, float, bool]]] = {}
    found = lexicon.candidates(low, starts, ends) if len(starts) else []
    owners = np.searchsorted(first, found, side="right") - 1
    breaks = np.flatnonzero(data == 10) if len(found) else found
    line, until, inside = 0, -1, np.zeros(0, dtype=bool)
    for at, owner in zip(found, owners):
        s, e = int(starts[at]), int(ends[at])
        exact, near = lexicon.weight(low[s:e].tobytes())
        if exact or near:
            if s >= until:
                k = int(np.searchsorted(breaks, s))
                line = max(int(offsets[owner]), int(breaks[k - 1]) + 1 if k else 0)
                until = min(int(offsets[owner + 1]), int(breaks[k]) if k < len(breaks) else len(data))
                inside = quotations(data[line:until].tobytes())
            hits.setdefault(int(owner), []).append((int(at), exact, near, bool(inside[s - line])))
    for owner, found_here in hits.items():
        at, exact, near, said = (np.array(x) for x in zip(*found_here))
        open_weight = np.where(said, 0.0, exact)
        total = np.concatenate([[0.0], np.cumsum(open_weight)])
        window = (total[np.searchsorted(at, at + 2 * WINDOW, side="right")] - total[:-1]).max()
        words = first[owner + 1] - first[owner]
        out[owner] = [math.log1p(open_weight.sum()), math.log1p(window), math.log1p(exact[said].sum()),
                      math.log1p(near.sum()), math.log1p(100 * open_weight.sum() / words)]
    return out


@dataclass
class ToxicityModel:
    """Lexicon terms with weights, and the logistic model over ``FEATURES`` (its last entry is the constant)."""

    terms: dict[str, float]
    coefficients: list[float] = field(default_factory=list)


def _features(terms: dict[str, float], text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                rows = text_features(lexicon, part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, rows.T)], [*part.schema.names, *FEATURES])
    return run


def _with_features(rows: DataFrame, terms: dict[str, float], text_col: str = "text") -> DataFrame:
    """All columns of ``rows`` and ``FEATURES``; nothing is joined, so no text is shuffled."""
    kind = StructType([*rows.schema.fields, *[StructField(f, DoubleType()) for f in FEATURES]])
    return rows.mapInArrow(_features(terms, text_col), kind)


def _sample(labels: DataFrame) -> DataFrame:
    """At most ``FIT_DOCUMENTS`` labelled documents of either label, drawn by a seeded hash."""
    parts = [labels.where(F.col("toxic") == x).orderBy(F.xxhash64(F.lit(5), "doc_id")).limit(FIT_DOCUMENTS) for x in (0, 1)]
    return parts[0].union(parts[1])


def fit_lexicon(texts: DataFrame) -> dict[str, float]:
    """Terms that toxic texts (``text``, ``toxic``) use far more often than others; copies count once.

    Every term with enough evidence is kept, so the number of texts bounds the lexicon.
    """
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(low, F.lit(_LETTERS), 0)
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in STEMS]
    once = texts.dropDuplicates(["text"])
    n = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    counts = (once.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    weight = F.log((F.col("bad") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (n.get(0, 0) + 1))
    rows = (counts.where((F.col("bad") >= LEAST_TEXTS) & (F.length("term") >= 3) & (F.length("term") <= 100))
            .withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT).collect())
    return {r["term"]: r["weight"] for r in rows}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> list[float]:
    """Coefficients and constant of a ridge-regularised logistic model, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return [float(v) for v in w]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1); rows with a null label or text are not used.

    A lexicon learned on two thirds of the labelled documents is tried on the others, which gives the logistic
    model; the final lexicon comes from all. Each part reads at most ``FIT_DOCUMENTS`` of either label. Without
    labels of both kinds every score is 0.
    """
    third = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), third.alias("third")).where("toxic is not null")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")

    def read(part: DataFrame) -> DataFrame:
        return saved(texts.join(F.broadcast(_sample(part)), "doc_id"), "toxicity-fit")

    learned, checked = read(known.where("third < 2")), read(known.where("third = 2"))
    terms = fit_lexicon(learned.union(checked))
    rows = _with_features(checked.select("toxic", "text"), fit_lexicon(learned)).drop("text").toArrow()
    table = np.column_stack([rows.column(c).to_numpy().astype(float) for c in ["toxic", *FEATURES]]) if rows.num_rows else np.zeros((0, 6))
    if len(set(table[:, 0])) < 2:
        return ToxicityModel(terms, [0.0] * len(FEATURES) + [-30.0])
    return ToxicityModel(terms, fit_logistic(table[:, 1:], table[:, 0]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 at ``threshold`` or above).

    Whole texts are read. Null and empty texts get the score of a text without any match; repeated rows stay
    repeated. Columns of the documents with one of the two names are replaced.
    """
    *weights, constant = model.coefficients
    total = sum((F.col(f) * w for f, w in zip(FEATURES, weights)), F.lit(constant))
    return (_with_features(docs.drop(*FEATURES), model.terms, text_col).withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop(*FEATURES))
