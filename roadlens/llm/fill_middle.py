"""Fill-in-the-middle texts: a document is cut in three, and its middle moves behind its end.

A model trained on such texts learns to write what belongs between two given parts. Cuts fall on words or on
characters. They are found in bytes or in code points, and each kind is converted to the other through
an index of exceptions: only characters of several bytes are recorded, with the bytes that they have in excess, so plain ASCII
costs nothing and any cut is converted by one binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import byte_slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WideCharacters:
    """Converts between byte and code-point positions of one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        first = data[self.byte_at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.char_at = self.byte_at - self.excess[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.byte_at, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.char_at, at)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Byte positions of all units of a text: runs of the letters A to Z and a to z, and every other character."""
    low = data | 0x20
    letter = (low >= 97) & (low <= 122)
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def cut_positions(data: np.ndarray, unit: str, first: int, second: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of units, and the two cuts (smaller first) in bytes and in code points; ``first`` and ``second`` are any large numbers."""
    wide = WideCharacters(data)
    if unit == "words":
        starts = np.append(word_starts(data), len(data))
        cuts = starts[sorted((first % len(starts), second % len(starts)))]
        return len(starts) - 1, cuts, wide.to_chars(cuts)
    n = int(wide.to_chars(np.int64(len(data))))
    cuts = np.array(sorted((first % (n + 1), second % (n + 1))))
    return n, wide.to_bytes(cuts), cuts


def _rearranged(unit: str, seed: int, moved_percent: int, suffix_first_percent: int) -> Callable:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def one(doc_id: int | None, data: np.ndarray) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        drawn = np.frombuffer(digest, ">u4", 4).tolist()
        n, (a, b), (x, y) = cut_positions(data, unit, *drawn[:2])
        text = data.tobytes()
        if not text or drawn[2] % 100 >= moved_percent or any(m in text for m in marks):
            return n, "plain", None, None, text
        prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
        if drawn[3] % 100 < suffix_first_percent:
            return n, "spm", int(x), int(y - x), suffix + prefix + middle
        return n, "psm", int(x), int(y - x), prefix + suffix + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in byte_slices(batch, "text")):
            data, offsets = text_bytes(part.column("text"))
            ids = part.column("doc_id").to_pylist()
            rows = [one(i, data[lo:hi]) for i, lo, hi in zip(ids, offsets[:-1], offsets[1:])]
            n, form, prefix, middle, text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(text, pa.binary()).cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, unit: str = "words", seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its middle moved to the end, or left as it is.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is ``psm``
    (prefix, suffix, middle, each behind its mark), ``spm`` (suffix first) or ``plain``. ``moved_percent`` of the documents are cut
    at two random units, ``suffix_first_percent`` of these as ``spm``. The draw follows from ``seed`` and the id alone, so
    repeated rows give equal rows. Null and empty texts, and texts that hold one of the marks, stay plain. All rows without an id draw the same.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unit must be words or characters, not {unit!r}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_rearranged(unit, seed, moved_percent, suffix_first_percent),
                            "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of. No part holds a mark, so splitting at the marks is exact."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
