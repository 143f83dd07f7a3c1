"""Vectorised word and shingle hashes over Arrow batches of texts, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEED = 20_240_601
_RNG = np.random.default_rng(SEED)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_CHUNK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 2 * _CHUNK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            run = np.full(size, base, dtype=np.uint64)
            run[0] = 1
            _powers[name] = np.cumprod(run)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts).

    A null text is empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word (one entry more).

    Words are runs of anything but the ASCII white space 9 to 13 and 32; texts never share a word.
    """
    n = len(data)
    solid = np.zeros(n + 1, dtype=bool)
    solid[:n] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, the same wherever the word stands; memory follows ``_CHUNK``."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _CHUNK, side="right")))
        part = data[at:ends[j - 1]]
        up, down = _power(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one shingle, an empty one none."""
    n = len(words)
    if n == 0:
        return words
    k = min(n, size)
    out = np.full(n - k + 1, k, dtype=np.uint64)
    for j in range(k):
        out += words[j:n - k + 1 + j] * _STEP[j]
    return mix(out)


def per_text_words(texts: pa.Array, lower: bool = False, part_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
    """Word hashes of one text after another, working on a few megabytes of text at a time."""
    sizes = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.cumsum(sizes) // part_bytes
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(cuts, cuts[lo], side="right"))
        data, offsets = text_bytes(texts.slice(lo, hi - lo))
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(lower_ascii(data) if lower else data, starts, ends)
        for i in range(hi - lo):
            yield words[first[i]:first[i + 1]]
        lo = hi


def byte_slices(batch: pa.RecordBatch, column: str, part_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most about ``part_bytes`` of text, or of one longer text."""
    cuts = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // part_bytes
    lo = 0
    while lo < len(batch):
        hi = int(np.searchsorted(cuts, cuts[lo], side="right"))
        yield batch.slice(lo, hi - lo)
        lo = hi


def cuts_of(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between neighbouring cuts: the least, then what the others add in as few bytes as it takes."""
    out = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        least = values[lo:hi].min()
        more = (values[lo:hi] - least).view(np.uint64)
        out.append(least.tobytes() + more.astype(np.min_scalar_type(int(more.max()))).tobytes())
    return pa.array(out, pa.binary())


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of one entry of ``packed``."""
    return np.frombuffer(data, f"u{(len(data) - 8) // n}", offset=8).astype(np.int64) + np.frombuffer(data, np.int64, 1)


def steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """What each value adds to the one before it; between neighbouring cuts the first counts from 0."""
    out = np.diff(values, prepend=0)
    out[cuts[:-1]] = 0
    return out
