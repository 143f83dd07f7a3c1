"""SentencePiece encoding and decoding: an Aho-Corasick automaton drives a single-pass Viterbi.

The automaton holds every piece of a vocabulary. Run over a text once, it reports at each position all pieces that end there, through
its output links. In a byte-pair vocabulary a piece's score says how early its parts are merged, so scores do not add up
along a path: a path counts if merging would stop at its pieces. That can be told from neighbours alone. A piece is accepted where merging its
own text gives it whole, and merging it together with the piece before it leaves the two apart; one piece per position passes. The ids
are those of the vocabulary's own encoder.

Spaces are written as U+2581 with one put before the text, as SentencePiece does. A character without a
piece of its own, and a U+2581 that stood in the text, becomes its UTF-8 bytes, so every text decodes to itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_SWAP = str.maketrans({" ": SPACE, SPACE: " "})
# Pieces hold the space mark only in front or alone, so no piece crosses from a word into the next mark.
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Longest text part whose encoding is remembered, and how many are.
CACHED_CHARS, CACHED_PARTS = 40, 600_000
CACHED_PAIRS = 1_000_000
NEVER = float("-inf")


class Pieces(dict):
    """A vocabulary as automaton; as a dict, encodings of the text parts seen so far."""

    def __init__(self, model: bytes):
        super().__init__()
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton = ahocorasick.Automaton()
        self.bytes_ids, self.spelled = [0] * 256, []
        self.scores: dict[str, float] = {}
        self.texts: dict[int, str] = {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes_ids[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.spelled.append(b"")
            else:
                self.scores[piece], self.texts[i] = vocabulary.get_score(i), piece
                self.spelled.append(piece.translate(_SWAP).encode())
                self.automaton.add_word(piece, (len(piece), i))
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} holds a space mark inside")
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging neighbours in the order of their scores ends with; equal scores merge from the left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole behind ``before`` (-1: a start, or a character without a piece)."""
        texts = [self.texts[i] for i in (before, piece) if i >= 0]
        return self.merged("".join(texts)) == texts

    def best_path(self, part: str) -> list[int]:
        """Ids of the pieces at which merging ``part`` stops."""
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        apart, size = self.apart, len(self.spelled)
        # Per position, the length and id of the piece that ends there; a character without a piece stands alone.
        came, done = [(1, -1)] * (len(part) + 1), -1
        for end, found in self.automaton.iter(part):
            if end != done:
                before, piece = came[end + 1 - found[0]][1], found[1]
                pair = before * size + piece
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.may_follow(before, piece)
                if fits:
                    came[end + 1], done = found, end
        ids, at = [], len(part)
        while at:
            length, piece = came[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.bytes_ids[b] for b in reversed(part[at - 1].translate(_SWAP).encode())]
            at -= length
        return ids[::-1]

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.best_path(part), np.int32).tobytes()
        if len(part) <= CACHED_CHARS:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        # Replacing is much faster than translating, but cannot swap.
        marked = text.translate(_SWAP) if SPACE in text else text.replace(" ", SPACE)
        parts = _UNIT.findall(SPACE + marked) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def load(name: str) -> Pieces:
    """The vocabulary file ``name`` that the session ships to its executors."""
    with open(SparkFiles.get(name), "rb") as f:
        return Pieces(f.read())


def _encode(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(name)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                texts = [x or "" for x in part.column("text").to_pylist()]
                found = [pieces.encode(t) for t in texts]
                exact = [pieces.decode(ids) == t for ids, t in zip(found, texts)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), ids, pa.array(exact, pa.bool_())],
                    ["doc_id", "n_pieces", "piece_ids", "round_trip"])
    return run


def _decode(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(name)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(np.array(ids, np.int32)) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    return run


def _ship(df: DataFrame, model_path: str) -> str:
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rsplit("/", 1)[-1]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the vocabulary at ``model_path``.

    Returns ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip`` (the ids decode to the very
    text). Null and empty texts have no pieces. Repeated rows give repeated rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encode(_ship(docs, model_path)),
                            "doc_id long, n_pieces int, piece_ids array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of ``doc_id`` and ``piece_ids``; null ids give a null text, no ids an empty one."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(_decode(_ship(encoded, model_path)), "doc_id long, text string")
