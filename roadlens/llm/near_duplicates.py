"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, exact confirmation.

A signature has 64 positions of 16 bits; two documents of Jaccard similarity s differ at about
64 x (1 - s) positions. The positions are split into 16 chunks of 4. Two signatures that differ at
no more than 31 of them have, by the pigeonhole principle, a chunk with at most one difference, so
indexing every chunk once with each position left out finds all such pairs. The signature filter allows 30
differences; at a similarity of 0.8 a pair has 12.8 on average, and more than 30 about 3 times in 10 million pairs.

Documents of equal shingle sets are one node. Nodes that share an index entry are compared by
signature, the survivors' components gathered, and full shingle sets compared within each component.
Tasks return spanning links only, so a group of n near copies costs n rows, not n squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import block_pairs
from roadlens.llm.words import SEED, mix, per_text_words, shingles
from roadlens.operators.components import components
from roadlens.runtime import saved

POSITIONS, CHUNK = 64, 4
# Differing positions allowed among all 64: at similarity 0.8 exceeded by about 3 in 10 million pairs.
MOST_DIFFERENT = 30
BLOCK_ROWS = 1024
_RNG = np.random.default_rng(SEED + 1)
_MULTIPLY = _RNG.integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RNG.integers(0, 2**63, POSITIONS, dtype=np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Per position, 16 bits of the smallest hash of the set under that position's permutation."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 2048):
        low = np.minimum(low, (hashes[i:i + 2048, None] * _MULTIPLY + _ADD).min(axis=0))
    return (mix(low) >> np.uint64(48)).astype(np.uint16)


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signs = [], [], []
            for words in per_text_words(batch.column("text"), lower=True):
                found = np.unique(shingles(words, size))
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signs.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
    return run


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per signature and chunk, one 64-bit entry for each position left out."""
    for batch in batches:
        for lo in range(0, len(batch), 2000):
            part = batch.slice(lo, 2000)
            signs = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
            chunks = signs.reshape(len(part), -1, CHUNK).astype(np.uint64)
            entries = []
            for out in range(CHUNK):
                entry = np.arange(chunks.shape[1], dtype=np.uint64)[None, :] * np.uint64(CHUNK) + np.uint64(out)
                for at in (i for i in range(CHUNK) if i != out):
                    entry = (entry << np.uint64(16)) | chunks[:, :, at]
                entries.append(entry)
            keys = np.concatenate(entries, axis=1)
            nodes = np.repeat(part.column("node").to_numpy(zero_copy_only=False), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(keys.ravel().view(np.int64))],
                                             ["node", "entry"])


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same members as all near pairs do, at most one per member.

    ``near(i, others)`` tells which of ``others`` are near ``i``. A member already reached is not
    compared again, so a dense group takes few passes; every other pair is compared.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            links += [(i, j) for j in left[hit]]
            reached += list(left[hit])
            left = left[~hit]
    return links


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one task id after another, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1), len(tasks)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and hi > lo and held[0].column("task")[0].as_py() != tasks[lo]:
                yield pa.Table.from_batches(held)
                held = []
            if hi > lo:
                held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _links(pairs: Callable[[pa.Table], list[tuple[int, int]]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in by_task(batches):
            if rows.num_rows > 1:
                nodes = rows.column("node").to_numpy()
                for i, j in pairs(rows):
                    a.append(nodes[i])
                    b.append(nodes[j])
            if len(a) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _near_signatures(rows: pa.Table) -> list[tuple[int, int]]:
    signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
    return spanning_links(len(signs), lambda i, left: (signs[left] != signs[i]).sum(axis=1) <= MOST_DIFFERENT)


def _similar_texts(size: int, percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def run(rows: pa.Table) -> list[tuple[int, int]]:
        sets = [np.unique(shingles(w, size)) for w in per_text_words(rows.column("text").combine_chunks(), lower=True)]
        counts = np.array([len(s) for s in sets])
        known, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(counts)])
        mark = np.zeros(len(known), dtype=bool)

        def near(i: int, left: np.ndarray) -> np.ndarray:
            own = flat[starts[i]:starts[i + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[flat].astype(np.int64), starts[:-1])[left]
            mark[own] = False
            return 100 * common >= percent * (counts[left] + counts[i] - common)
        return spanning_links(len(sets), near)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (it is that document). Letters A to Z count as lower case. A
    text shorter than a shingle is one shingle; an empty or null text has none and is linked with nothing.
    Rows repeated with the same id give repeated rows. A row without an id is linked with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(_signatures(shingle_words),
                                    "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    linked = signed.where("digest is not null and doc_id is not null")
    sets = saved(linked.groupBy("digest").agg(F.min("doc_id").alias("node")), "shingle-sets")
    nodes = saved(linked.join(sets, "digest").where("doc_id = node").select("node", "signature")
                  .dropDuplicates(["node"]), "nodes")

    entries = saved(nodes.mapInArrow(_index_entries, "node long, entry long"), "index-entries")
    # Entries with the same members would compare the same pairs again: one of them is enough.
    shared = (entries.groupBy("entry")
              .agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
                   F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("members"))
              .where("n > 1").groupBy("n", "low", "high", "members").agg(F.min("entry").alias("entry")).select("entry"))
    meeting = block_pairs(saved(entries.join(shared, "entry"), "shared-entries"), "entry", "node", 4 * BLOCK_ROWS)
    close = (meeting.select("task", "node").join(nodes, "node").repartition("task").sortWithinPartitions("task")
             .mapInArrow(_links(_near_signatures), "a long, b long").distinct())
    groups = saved(components(close, "a", "b"), "candidate-groups")

    meeting = block_pairs(groups, "component", "node", BLOCK_ROWS).select("task", "node")
    # Members grow with the corpus, so they are joined by a shuffle at every size and never broadcast.
    similar = (texts.withColumnRenamed("doc_id", "node").join(meeting.hint("merge"), "node")
               .repartition("task").sortWithinPartitions("task")
               .mapInArrow(_links(_similar_texts(shingle_words, percent)), "a long, b long").distinct())
    found = components(similar, "a", "b")
    component = F.coalesce("component", "node", "doc_id")
    return (signed.join(sets, "digest", "left").join(found, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
