"""Tokens per section of a document, from one encoding of the whole text.

Each text is encoded once. The tokens' byte lengths give their spans, which are joined by interval
with the spans of the text's sections. A token that crosses a border goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "most")
# A single space between two other characters always starts a new token, so the parts between such spaces
# can be encoded alone. Where a space meets other white space, the text is encoded in one piece.
_UNSAFE = re.compile(r" \s|\s |^ | $")
CACHED_CHARS, CACHED_PARTS = 40, 400_000


class TokenLengths(dict):
    """Byte lengths of a text part's tokens, as 16-bit numbers; remembers short parts."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.uint16)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def __missing__(self, part: str) -> bytes:
        found = self.lengths[self.encoding.encode_ordinary(part)].tobytes()
        if len(part) <= CACHED_CHARS:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = found
        return found

    def of(self, text: str) -> np.ndarray:
        if _UNSAFE.search(text):
            return self.lengths[self.encoding.encode_ordinary(text)]
        first, *rest = text.split(" ")
        return np.frombuffer(b"".join([self[first], *map(self.__getitem__, [" " + x for x in rest])]), np.uint16)


@lru_cache(maxsize=1)
def load(name: str) -> TokenLengths:
    return TokenLengths(SparkFiles.get(name))


def section_tokens(lengths: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the tokens' lengths and the sections' end offsets in bytes.

    Rule ``start``: the section that holds the token's first byte. Rule ``most``: the one that holds most of
    its bytes, the earlier one of equals.
    """
    ends = np.cumsum(lengths.astype(np.int64))
    starts = ends - lengths
    own = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, ends, side="left")
        for i in np.flatnonzero(last > own):
            borders = np.clip(np.concatenate([[starts[i]], section_ends[own[i]:last[i]], [ends[i]]]), starts[i], ends[i])
            own[i] += int(np.argmax(np.diff(borders)))
    return np.bincount(own, minlength=len(section_ends))


def _count(name: str, rule: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(name)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                ids, numbers, spans, counts = [], [], [], []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    ends = np.flatnonzero(data == 10) + 1
                    if not len(ends) or ends[-1] < len(data):
                        ends = np.append(ends, len(data))
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    ids.append(pa.array([doc] * len(ends), pa.int64()))
                    numbers.append(np.arange(len(ends)))
                    spans.append(np.stack([chars[np.concatenate([[0], ends[:-1]])], chars[ends]]))
                    counts.append(section_tokens(tokens.of(text), ends, rule) if text else np.zeros(1, np.int64))
                start, end = np.concatenate(spans, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(ids), pa.array(np.concatenate(numbers).astype(np.int32)), pa.array(start), pa.array(end),
                     pa.array(np.concatenate(counts).astype(np.int64))],
                    ["doc_id", "section", "start_char", "end_char", "n_tokens"])
    return run


def tokens_by_section(docs: DataFrame, ranks_path: str, rule: str = "most", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document, encoded as whole texts with the ranks at ``ranks_path``.

    A section is a line with its line feed. Returns ``doc_id``, ``section`` (from 0), ``start_char``,
    ``end_char`` and ``n_tokens``; a document's counts add up to its tokens. Null and empty texts have
    one section without tokens. Repeated rows give repeated rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    docs.sparkSession.sparkContext.addFile(ranks_path)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_count(ranks_path.rsplit("/", 1)[-1], rule),
                            "doc_id long, section int, start_char long, end_char long, n_tokens long")
