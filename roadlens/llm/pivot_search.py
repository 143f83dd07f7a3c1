"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a few pivots are computed once. By the triangle inequality
they bound a pair's distance from below, and so its inner product from above. Candidates are scored in the
order of that bound until no further one can reach the k best.

Vectors are integers: each component x becomes floor(scale * x), so scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.near_duplicates import by_task
from roadlens.runtime import saved

PIVOTS = 16
QUERY_BLOCK, ROW_BLOCK = 2048, 8192


def _matrix(rows: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """A column of binary vectors as one matrix; shorter vectors are filled up with zeros."""
    parts = [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
    out = np.zeros((len(parts), max((len(p) for p in parts), default=0)), kind)
    for i, p in enumerate(parts):
        out[i, :len(p)] = p
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    wide = max(vectors.shape[1], pivots.shape[1])
    v, p = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))).astype(np.float64) for x in (vectors, pivots))
    return np.sqrt(np.maximum((v * v).sum(1)[:, None] + (p * p).sum(1)[None, :] - 2 * v @ p.T, 0))


def _pivot_table(pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _distances(_matrix(batch, "vector", np.int64), pivots)
                yield batch.append_column("far", pa.array([x.tobytes() for x in far], pa.binary()))
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.asarray(x, np.int64).tobytes() for x in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("query"), pa.array(vectors, pa.binary())],
                                         ["vec_id", "query", "vector"])


def best(query: np.ndarray, bound: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows for one query; ties go to the smaller id.

    ``bound`` is at least each row's score. Rows are scored from the highest bound down, in growing
    portions, until the next bound is below the k-th best score.
    """
    order = np.argsort(-bound)
    found_ids, found = ids[:0], np.zeros(0, rows.dtype)
    at, step = 0, 256
    while at < len(order) and (len(found) < k or bound[order[at]] >= found[-1]):
        part = order[at:at + step]
        found_ids = np.concatenate([found_ids, ids[part]])
        found = np.concatenate([found, rows[part] @ query])
        top = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[top], found[top]
        at, step = at + step, step * 4
    return found_ids, found


def _search(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            ids, asks = rows.column("vec_id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
            vectors, far = _matrix(rows, "vector", np.int64), _matrix(rows, "far", np.float64)
            norms = (vectors.astype(np.float64) ** 2).sum(1)
            if norms.max() < 2**52:  # sums of products are then exact as doubles, and much faster
                vectors = vectors.astype(np.float64)
            own, v, d, n = ids[~asks], vectors[~asks], far[~asks], norms[~asks]
            out: list[list] = [[], [], []]
            for i in np.flatnonzero(asks):
                apart = np.abs(d - far[i]).max(axis=1, initial=0)
                bound = (norms[i] + n - apart * apart) / 2 + 1  # the 1 covers rounding of the distances
                other = own != ids[i]
                got, score = best(vectors[i], bound[other], v[other], own[other], k)
                out[0].append(np.full(len(got), ids[i]))
                out[1].append(got)
                out[2].append(score.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in out],
                                             ["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of highest inner product with each query row, among all rows but itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Rows whose id or vector is null,
    or whose vector holds a null, NaN or infinity, take no part. A shorter vector, even an empty one, counts as filled up with
    zeros. Rows repeated with the same id and vector count once. Queries and rows meet in blocks of a
    fixed size, one task per pair of blocks, so memory does not follow the table.
    """
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    whole = (vectors.where(usable)
             .select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("query"),
                     F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
             .distinct())
    packed = saved(whole.mapInArrow(_pack, "vec_id long, query boolean, vector binary"), "vectors")
    chosen = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    table = saved(packed.mapInArrow(_pivot_table(_matrix(chosen, "vector", np.int64)),
                                    "vec_id long, query boolean, vector binary, far binary"), "pivot-table")
    rows, asked = table.count(), table.where("query").count()
    row_blocks, query_blocks = -(-rows // ROW_BLOCK), -(-asked // QUERY_BLOCK)
    own = F.xxhash64("vec_id")
    sides = [table.where(side).select("vec_id", "vector", "far", F.lit(asks).alias("asks"),
                                      F.pmod(own, F.lit(max(mine, 1))).alias("mine"),
                                      F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1))).alias("other"))
             for side, asks, mine, others in (("query", True, query_blocks, row_blocks), ("true", False, row_blocks, query_blocks))]
    met = (sides[0].withColumn("task", F.col("mine") * max(row_blocks, 1) + F.col("other"))
           .union(sides[1].withColumn("task", F.col("other") * max(row_blocks, 1) + F.col("mine")))
           .drop("mine", "other"))
    found = (met.repartition("task").sortWithinPartitions("task")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
