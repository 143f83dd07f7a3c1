"""Mix sources to target weights by fitting document lengths to each source's word budget.

A source's budget is met in three steps on its length histogram (documents per exact length):
whole passes over the source; then, of the rest, the same share of every length by systematic
counting, which misses the budget by at most about one longest document; then a bounded
knapsack over the lengths still free, which fits what is left. Documents are then drawn by a
seeded order within each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.frames import WORD_PATTERN, join_same, ranked
from roadlens.runtime import saved

SEED = 7
# Largest remainder, in words, that the knapsack table covers; longer documents are placed before.
KNAPSACK_WORDS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words each source gives: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and split ``share`` of all
    words by them. A source stops at ``most`` times its own words; what is above goes to the others by
    weight until none is above. One row per source goes through one task.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                      % len(weights) + 1).cast("int"))
    # In order of the level (words per weight) at which each source fills up, the level that uses
    # up the budget is the same for all sources that do not fill up.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", w)
            .withColumn("full_at", F.col("source_size") * most / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(min(share, most)))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("source_size") * most, F.coalesce(F.col("level") * F.col("weight"),
                                                                    F.col("source_size") * most)).alias("target")))


def fit_lengths(sizes: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    Bounded knapsack: one bit per reachable sum, lengths added shortest first in powers of two of
    their count, until the budget itself is reachable.
    """
    take = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes):
        if budget <= KNAPSACK_WORDS:
            break
        take[i] = min(free[i], budget // sizes[i])
        budget -= int(take[i] * sizes[i])
    reach, steps, mask = 1, [], (1 << (min(budget, KNAPSACK_WORDS) + 1)) - 1
    budget = min(budget, KNAPSACK_WORDS)
    for i in np.argsort(sizes):
        left, part = min(int(free[i] - take[i]), budget // max(int(sizes[i]), 1)), 1
        while left > 0 and not reach >> budget & 1:
            part = min(part, left)
            steps.append((i, part, reach))
            reach |= (reach << (part * int(sizes[i]))) & mask
            left, part = left - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(sizes[i])
    return take


def choose_lengths(size: np.ndarray, n: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``n`` documents of each ``size`` to take for ``budget`` words; sizes descend.

    Every length first gives the same share, by counting documents off in order of length; the knapsack then
    fits what is left of the budget.
    """
    total = int((size * n).sum())
    if 2 * budget > total:  # leaving few documents out fits more closely than picking many
        return n - choose_lengths(size, n, total - budget)
    take = np.diff(np.floor(np.cumsum(n) * (budget / total)), prepend=0).astype(np.int64)
    over = int((size * take).sum()) - budget
    for i in range(len(size) - 1, -1, -1):  # shortest first, give back what is above the budget
        if over <= 0:
            break
        back = min(int(take[i]), -(-over // int(size[i])))
        take[i] -= back
        over -= back * int(size[i])
    return take + fit_lengths(size, n - take, -over)


def _plan_source(g: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: full passes over it and how many documents get one pass more."""
    g = g[g["size"] > 0].sort_values("size", ascending=False)
    size, n = g["size"].to_numpy(np.int64), g["n"].to_numpy(np.int64)
    total = int((size * n).sum())
    passes, rest = divmod(int(round(float(g["target"].iloc[0]))), total) if total else (0, 0)
    extra = choose_lengths(size, n, rest) if rest else 0 * n
    return pd.DataFrame({"source": g["source"].to_numpy(), "size": size, "passes": passes, "extra": extra})


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, as words.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its source should give)
    and ``taken`` (its words in the mix: 0 or a multiple of ``size`` up to ``most`` times). Null and
    empty texts have size 0 and give nothing. A null source is a source of its own. Repeated rows are
    separate documents that share their place in the seeded order. An empty table gives no rows.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")),
                  "document-sizes")
    lengths = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "length-counts")
    targets = saved(source_targets(lengths.select("source", (F.col("size") * F.col("n")).alias("size")),
                                   weights, share, most), "source-targets")
    plan = saved(join_same(lengths, targets, ["source"]).groupBy("source")
                 .applyInPandas(_plan_source, "source string, size long, passes long, extra long"), "length-plan")
    planned = join_same(sized, plan, ["source", "size"], "left").fillna(0, ["passes", "extra"])
    # Only lengths of which some documents, but not all, get one more pass need an order.
    drawn = ranked(planned.where("extra > 0"), ["source", "size"], F.xxhash64(F.lit(seed), "doc_id"))
    rows = (planned.where("extra = 0").withColumn("rank", F.lit(1).cast("long"))
            .unionByName(drawn))
    passes = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")
    return (join_same(rows, targets, ["source"])
            .select("doc_id", "size", "source_size", "target", (passes * F.col("size")).alias("taken")))
