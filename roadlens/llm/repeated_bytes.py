"""Removes text that already stands in an earlier document, byte by byte, with suffix arrays.

Every string of ``length`` bytes belongs to its gram, the short substring of smallest hash. Neighbouring strings mostly share one, so
they travel as one run, and equal strings meet wherever they stand. Runs that are equal as a whole are settled by their first
holder. Where runs around one gram differ, as at the borders of a repeated passage, their bytes are fetched and put into a
suffix array, in which equal strings are neighbours. Common phrases stand in many runs that share no string; marks of the bytes
around the gram tell most of those, so they are not fetched. At last every document meets its repeated strings and is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.near_duplicates import by_task
from roadlens.llm.suffix_groups import suffix_array
from roadlens.llm.words import byte_slices, cuts_of, packed, text_bytes, unpacked, word_hashes
from roadlens.runtime import saved

GRAM = 20
# Strings in one run, at most: repetitive texts would otherwise give runs without end.
RUN_STRINGS = 64
# Text that a task holds, on average.
TASK_BYTES = 8 << 20
# Symbols per suffix array, unless one gram alone has more. Small ones stay in the processor's cache.
ARRAY_SYMBOLS = 20_000
# Differing runs around one gram that may share an array. With more, their strings are grouped across the cluster instead.
CROWD = 10_000
# Marks per run: each stands for the strings with about as many bytes before the gram, and is a hash of bytes that all of them hold.
MARKS = 3
# The mark of a run whose first gram is not in all its strings, as the gram comes again: it may share strings with any other run.
_ANY = 0xFFFF
# Gram, content and marks of a run. A gram's hash only has to keep most grams of one task apart.
_HASHES = (np.uint32, np.uint64, *[np.uint16] * MARKS)
# Runs of strings, packed: documents, first places, numbers of strings, and hashes unless the run is known to be repeated.
_RUNS = "task long, n int, docs binary, at binary, strings binary, hashes binary, crowded boolean"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def string_marks(grams: np.ndarray, start: np.ndarray, strings: np.ndarray, least: np.ndarray, length: int) -> list[np.ndarray]:
    """``MARKS`` marks per run, from the hashes of all grams and each run's own, the ``least``.

    Runs around one gram that share a string have a mark in common, unless one is ``_ANY``; 0 is none.
    """
    gram_at, left, step = start.copy(), np.arange(len(start)), 0
    while len(left):
        left = left[grams[start[left] + step] != least[left]]
        gram_at[left] += 1
        step += 1
    many = gram_at < start + strings - 1
    marks = []
    edges = np.linspace(0, length - GRAM + 1, MARKS + 1).astype(int)
    for near, far in zip(edges[:-1], edges[1:] - 1):
        mark = np.where(many, _ANY, 0).astype(np.uint16)
        held = np.flatnonzero(~many & (gram_at - near >= start) & (gram_at - far < start + strings) & (near <= far))
        # All those strings hold the bytes between the two grams at the ends of what they share.
        ends = grams[gram_at[held] - near] + np.uint64(3) * grams[gram_at[held] - far + length - GRAM]
        mark[held] = (ends >> np.uint64(32)) % np.uint64(_ANY - 1) + np.uint64(1)
        marks.append(mark)
    return marks


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one gram: start, number of strings, gram, hash of all their bytes, the text's index, and marks."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64, *[np.uint16] * MARKS))
    at = np.arange(len(data) - GRAM + 1)
    grams = word_hashes(data, at, at + GRAM)
    gram = sliding_least(grams, length - GRAM + 1)
    # A text's last strings would reach into the next text.
    whole = np.diff(offsets) >= length
    inside = np.zeros(len(gram) + 1, np.int8)
    inside[offsets[:-1][whole]] += 1
    inside[offsets[1:][whole] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    start = np.flatnonzero(_changes(gram) | _changes(inside))
    strings = np.diff(np.append(start, len(gram)))
    start, strings = start[inside[start]], strings[inside[start]]
    parts = -(-strings // RUN_STRINGS)
    before = RUN_STRINGS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    start, strings = np.repeat(start, parts) + before, np.minimum(np.repeat(strings, parts) - before, RUN_STRINGS)
    return (start, strings, gram[start], word_hashes(data, start, start + strings + length - 1),
            np.searchsorted(offsets, start, side="right") - 1, *string_marks(grams, start, strings, gram[start], length))


def _packed_runs(task: np.ndarray, docs: np.ndarray, at: np.ndarray, strings: np.ndarray, hashes: list[np.ndarray] | None = None,
                 crowded: bool = False) -> pa.RecordBatch:
    order = np.argsort(task, kind="stable")
    cuts = cuts_of(task[order]) if len(task) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1], cuts[1:]))
    known = [b"".join(h[order[lo:hi]].tobytes() for h in hashes) if hashes else None for lo, hi in spans]
    return pa.RecordBatch.from_arrays(
        [pa.array(task[order[cuts[:-1]]], pa.int64()), pa.array(np.diff(cuts), pa.int32()),
         *[packed(x[order].astype(np.int64), cuts) for x in (docs, at, strings)], pa.array(known, pa.binary()), pa.array([crowded] * len(spans), pa.bool_())],
        ["task", "n", "docs", "at", "strings", "hashes", "crowded"])


def _unpacked_runs(rows: pa.Table, hashes: Sequence[type] = ()) -> list[np.ndarray]:
    """Documents, first places and numbers of strings of packed runs, and their hashes, of the types ``hashes``."""
    out: list[list] = [[np.zeros(0, t)] for t in [*[np.int64] * 3, *hashes]]
    for row in rows.select(["n", "docs", "at", "strings", "hashes"]).to_pylist():
        values, begin = [unpacked(row[c], row["n"]) for c in ("docs", "at", "strings")], 0
        for kind in hashes:
            values.append(np.frombuffer(row["hashes"], kind, row["n"], begin))
            begin += values[-1].nbytes
        for column, part in zip(out, values):
            column.append(part)
    return [np.concatenate(x) for x in out]


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; true at the start."""
    return np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def _in_first_document(docs: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether a row has the document of its group's first row; ``new`` marks where groups start."""
    return docs == docs[np.flatnonzero(new)][np.cumsum(new) - 1]


def _apart(docs: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether a row's group has rows of several documents; ``new`` marks where groups start."""
    cuts = np.flatnonzero(new)
    return (np.maximum.reduceat(docs, cuts) != np.minimum.reduceat(docs, cuts))[np.cumsum(new) - 1] if len(docs) else np.zeros(0, bool)


def may_share(docs: np.ndarray, gram: np.ndarray, marks: Sequence[np.ndarray]) -> np.ndarray:
    """Which runs, in order of their grams, may share a string with another document's run."""
    found = np.isin(gram, gram[marks[0] == _ANY])
    for mark in marks:
        order = np.lexsort((mark, gram))
        order = order[mark[order] > 0]
        found[order] |= _apart(docs[order], _changes(gram[order]) | _changes(mark[order]))
    return found


def _runs_by_gram(length: int, tasks: int) -> Callable:
    """Runs of all texts. Of equal ones in the same few megabytes only the smallest document's go on; the others are repeated for sure."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in byte_slices(batch, "text")):
            data, offsets = text_bytes(part.column("text"))
            start, strings, gram, content, owner, *marks = string_runs(data, offsets, length)
            docs, at = part.column("key").to_numpy()[owner], start - offsets[owner]
            order = np.lexsort((docs, content, gram))
            first = _in_first_document(docs[order], _changes(gram[order]) | _changes(content[order]))
            later, order = order[~first], order[first]
            yield _packed_runs(docs[later] % tasks, docs[later], at[later], strings[later])
            task, gram = np.divmod(gram[order], np.uint64(tasks))[::-1]
            yield _packed_runs(task.astype(np.int64), docs[order], at[order], strings[order],
                               [gram.astype(np.uint32), content[order], *[m[order] for m in marks]])
    return run


def _first_holders(tasks: int, crowd: int) -> Callable:
    """Runs whose bytes an earlier document has, now by document; and with their gram, first holders around which other runs differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            open_rows = np.array([h is not None for h in rows.column("hashes").to_pylist()])
            yield from rows.filter(pa.array(~open_rows)).to_batches()
            docs, at, strings, gram, content, *marks = _unpacked_runs(rows.filter(pa.array(open_rows)), _HASHES)
            if not len(docs):
                continue
            order = np.lexsort((docs, content, gram))
            docs, at, strings, gram, content, *marks = (x[order] for x in (docs, at, strings, gram, content, *marks))
            new_gram = _changes(gram)
            new = new_gram | _changes(content)
            first = _in_first_document(docs, new)
            yield _packed_runs(docs[~first] % tasks, docs[~first], at[~first], strings[~first])
            holders = np.where(first, docs, docs[np.flatnonzero(new_gram)][np.cumsum(new_gram) - 1])
            kept = np.flatnonzero(first & _apart(holders, new_gram))
            kept = kept[may_share(docs[kept], gram[kept], [m[kept] for m in marks])]
            # The same gram in another task gets another key.
            key = gram[kept].astype(np.uint64) * np.uint64(tasks) + np.uint64(rows.column("task")[0].as_py())
            groups, mine = np.unique(key, return_inverse=True)
            many = np.bincount(mine, new[kept], len(groups))[mine] > crowd
            for crowded in (False, True):
                part = kept[many == crowded]
                yield _packed_runs(docs[part] % tasks, docs[part], at[part], strings[part], [key[many == crowded]], crowded)
    return run


def _runs_in_texts(rows: pa.Table, crowded: bool) -> tuple[np.ndarray, ...]:
    """The bytes of a task's texts, and its crowded or other runs in the order of their start there: start, document, first place, number
    of strings, gram."""
    is_text = rows.column("n").is_null()
    texts = rows.filter(is_text)
    data, offsets = text_bytes(texts.column("text").combine_chunks())
    place = dict(zip(texts.column("key").to_pylist(), offsets.tolist()))
    docs, at, strings, gram = _unpacked_runs(rows.filter(pa.compute.equal(rows.column("crowded"), crowded)), [np.uint64])
    start = np.array([place[d] for d in docs.tolist()], np.int64) + at
    order = np.argsort(start)
    return data, *(x[order] for x in (start, docs, at, strings, gram))


def _bytes_of_runs(length: int) -> Callable:
    """The bytes of runs, from the texts that share a task with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            data, start, docs, at, strings, gram = _runs_in_texts(rows, False)
            for lo in range(0, len(docs), 50_000):
                part = slice(lo, lo + 50_000)
                body = [data[s:e].tobytes() for s, e in zip(start[part], start[part] + strings[part] + length - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(gram[part].view(np.int64)), pa.array(docs[part]), pa.array(at[part]), pa.array(body, pa.binary())],
                                                 ["task", "doc", "at", "body"])
    return run


def _packed_strings(docs: np.ndarray, at: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Repeated strings by document, neighbouring ones as one run."""
    order = np.lexsort((at, docs))
    docs, at = docs[order], at[order]
    start = np.flatnonzero(_changes(docs) | _changes(at - np.arange(len(at))))
    return _packed_runs(docs[start] % tasks, docs[start], at[start], np.diff(np.append(start, len(docs))))


def _split_holders(docs: np.ndarray, at: np.ndarray, gram: np.ndarray, content: np.ndarray, tasks: int) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Strings whose bytes an earlier document has here, packed; and the columns of all others."""
    order = np.lexsort((docs, content, gram))
    docs, at, gram, content = (x[order] for x in (docs, at, gram, content))
    first = _in_first_document(docs, _changes(gram) | _changes(content))
    return _packed_strings(docs[~first], at[~first], tasks), [x[first] for x in (docs, at, gram, content)]


def _crowded_strings(length: int, tasks: int) -> Callable:
    """Every string of crowded runs by its hash. Of equal ones in one task only the smallest document's go on; the others are repeated for sure."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            data, start, docs, at, strings, gram = _runs_in_texts(rows, True)
            for lo in range(0, len(docs), 50_000):
                part = slice(lo, lo + 50_000)
                n = strings[part]
                more = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                begin = np.repeat(start[part], n) + more
                later, (doc, place, group, content) = _split_holders(
                    np.repeat(docs[part], n), np.repeat(at[part], n) + more, np.repeat(gram[part], n), word_hashes(data, begin, begin + length), tasks)
                yield later
                yield _packed_runs((content % np.uint64(tasks)).astype(np.int64), doc, place, np.ones(len(doc), np.int64), [group, content])
    return run


def _later_strings(tasks: int) -> Callable:
    """Strings that an earlier document has too, by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            is_open = rows.column("hashes").is_valid()
            yield from rows.filter(pa.compute.invert(is_open)).to_batches()
            docs, at, _, gram, content = _unpacked_runs(rows.filter(is_open), [np.uint64] * 2)
            yield _split_holders(docs, at, gram, content, tasks)[0]
    return run


def repeated_strings(bodies: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """Of all strings in ``bodies``, those that a body of a smaller document has too: index of the body, and place in it."""
    sizes = np.array([len(b) for b in bodies])
    data = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    symbols = data.astype(np.int16) + 2
    symbols[ends] = 1
    symbols[-1] = 0
    body = np.repeat(np.arange(len(bodies)), sizes + 1)
    order = suffix_array(symbols, length)
    order = order[order + length <= ends[body[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[order]
    new = np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)])
    holder = docs[body[order]]
    least = np.minimum.reduceat(holder, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[holder > least])
    return np.column_stack([body[found], found - (ends - sizes)[body[found]]])


def _compared(length: int, tasks: int) -> Callable:
    def found(bodies: list[bytes], docs: list[int], at: list[int]) -> pa.RecordBatch:
        holders, places = np.array(docs), np.array(at)
        which, offset = repeated_strings(bodies, holders, length).T
        return _packed_strings(holders[which], places[which] + offset, tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        symbols = 0
        for rows in by_task(batches):
            for column, name in zip(held, ("body", "doc", "at")):
                column.extend(rows.column(name).to_pylist())
            symbols += pa.compute.sum(pa.compute.binary_length(rows.column("body"))).as_py()
            if symbols >= ARRAY_SYMBOLS:
                yield found(*held)
                held, symbols = ([], [], []), 0
        if held[0]:
            yield found(*held)
    return run


def merged_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one each, in order."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[new], reach[np.append(new[1:], True)[:len(start)]]


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for rows in by_task(batches):
            is_text = rows.column("n").is_null()
            docs, at, strings = _unpacked_runs(rows.filter(pa.compute.invert(is_text)))
            order = np.argsort(docs, kind="stable")
            docs, at, strings = docs[order], at[order], strings[order]
            for batch in rows.filter(is_text).to_batches():
                for part in byte_slices(batch, "text"):
                    data, offsets = text_bytes(part.column("text"))
                    spans, kept = [], []
                    keys = part.column("key").to_numpy()
                    for lo, hi, first, last in zip(offsets[:-1], offsets[1:], np.searchsorted(docs, keys), np.searchsorted(docs, keys, side="right")):
                        start, end = merged_spans(at[first:last], at[first:last] + strings[first:last] + length - 1)
                        spans.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
                        kept.append(b"".join(data[lo + a:lo + b].tobytes() for a, b in zip([0, *end.tolist()], [*start.tolist(), hi - lo])))
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                                     ["doc_id", "n_bytes", "spans", "kept"])
    return run


def _keyed(texts: DataFrame) -> DataFrame:
    """Texts with a number of their own that follows the ids: the id itself where all are there and differ."""
    if texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return texts.withColumn("key", F.col("doc_id"))
    order = [F.asc_nulls_last("doc_id"), F.asc_nulls_first("text")]
    return saved(texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("key", F.monotonically_increasing_id()), "numbered-texts")


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", task_bytes: int = TASK_BYTES,
                          crowd: int = CROWD) -> DataFrame:
    """Cut from every text the bytes of all ``length``-byte strings that a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (what was removed, as byte positions ``start`` and ``end``) and ``kept``, the other bytes.
    Strings are judged on the given texts, not on what is left of them, overlap, and never cross documents. Null and
    shorter texts keep all. Rows that share an id count as documents one after another, in the order of their texts; rows without an id
    come last. ``length`` must be at least ``GRAM``.
    """
    texts = _keyed(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    tasks = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // task_bytes | 1
    runs = texts.select("key", "text").mapInArrow(_runs_by_gram(length, tasks), _RUNS)
    held = saved(runs.repartition("task").sortWithinPartitions("task").mapInArrow(_first_holders(tasks, crowd), _RUNS), "string-runs")
    by_task_of_text = texts.withColumn("task", F.pmod("key", F.lit(tasks)))

    def with_texts(parts: DataFrame) -> DataFrame:
        return by_task_of_text.unionByName(parts, allowMissingColumns=True).repartition("task").sortWithinPartitions("task")

    # Both kinds of differing runs are read from one shuffle of the texts.
    differing = with_texts(held.where("hashes is not null"))
    bodies = differing.mapInArrow(_bytes_of_runs(length), "task long, doc long, at long, body binary")
    found = bodies.repartition("task").sortWithinPartitions("task").mapInArrow(_compared(length, tasks), _RUNS)
    if not held.where("crowded").isEmpty():
        strings = differing.mapInArrow(_crowded_strings(length, tasks), _RUNS)
        found = found.union(strings.repartition("task").sortWithinPartitions("task").mapInArrow(_later_strings(tasks), _RUNS))
    repeated = held.where("hashes is null").union(found)
    return with_texts(repeated).mapInArrow(_cut(length), "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
