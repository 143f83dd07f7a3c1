"""Exact duplicate texts by naming fixed-size blocks, then pairs of names, with integers.

Each text is cut into blocks of ``block_bytes``. Distinct blocks are sorted and numbered, so equal
blocks share a name; neighbouring names are then paired and numbered the same way until one name
is left per document. Two documents share that last name, at the same number of blocks, only if
their texts are equal byte for byte: names stand for contents, not for hashes of them.

The sort key of a block is its 64-bit fingerprint, then its content. Contents are compared once, to
find fingerprints that more than one content has; only those few need the content to tell their
blocks apart, so the joins carry numbers instead of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.frames import join_same
from roadlens.runtime import saved

BLOCK_BYTES = 4096


def integer_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number the distinct combinations of ``keys`` in their sort order (gaps allowed) and add ``name``."""
    names = (rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
             .withColumn("name", F.monotonically_increasing_id()))
    return join_same(rows, saved(names, "names"), keys)


def _blocks(block_bytes: int, of: Column) -> Column:
    """``of(block)`` for every block of the column ``body``, as an array; an empty text has one block."""
    last = F.greatest(F.ceil(F.octet_length("body") / F.lit(block_bytes)) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: of(F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes))))


def text_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = BLOCK_BYTES, fingerprint_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``blocks``, ``copies`` and ``name``.

    Documents have equal texts exactly when ``blocks`` and ``name`` agree. Null counts as empty text.
    Rows repeated with the same id and text, or without an id, give one row that counts them in ``copies``; an id with
    several texts gives one row for each. Other columns are not read.
    """
    def fingerprint(block: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(block), 64 - fingerprint_bits)

    body = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    body = body.select("doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), F.col("text").cast("binary").alias("body"))
    prints = saved(body.select("doc_id", "sha", _blocks(block_bytes, fingerprint).alias("prints"))
                   .groupBy("doc_id", "sha").agg(F.first("prints").alias("prints"), F.count("*").cast("int").alias("copies")), "block-prints")
    rows = prints.select("doc_id", "sha", "copies", F.size("prints").alias("blocks"),
                         F.posexplode("prints").alias("pos", "print"))

    contents = (body.select(F.explode(_blocks(block_bytes, lambda b: F.struct(fingerprint(b).alias("print"), b.alias("block")))))
                .select("col.*").distinct())
    clashes = saved(contents.groupBy("print").count().where("count > 1").select("print"), "block-clashes")
    if clashes.isEmpty():
        rows = rows.withColumn("version", F.lit(0))
    else:
        rows = rows.join(_versions(body, clashes, block_bytes, fingerprint), ["doc_id", "sha", "pos"], "left")
        rows = rows.withColumn("version", F.coalesce("version", F.lit(0)))

    rows = integer_names(rows, ["print", "version"]).select("doc_id", "sha", "copies", "blocks", "pos", "name")
    most = prints.agg(F.max(F.size("prints"))).first()[0] or 1
    done = rows.where("blocks = 1")
    rows = rows.where("blocks > 1")
    while most > 1:
        most = (most + 1) // 2
        side = F.col("pos") % 2
        pairs = (rows.groupBy("doc_id", "sha", "copies", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("at"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")))
        rows = saved(integer_names(pairs, ["left", "right"])
                     .select("doc_id", "sha", "copies", "blocks", F.col("at").alias("pos"), "name"), "block-pairs")
    return done.union(rows).select("doc_id", F.lower(F.hex("sha")).alias("text_sha256"), "blocks", "copies", "name")


def _versions(body: DataFrame, clashes: DataFrame, block_bytes: int, fingerprint) -> DataFrame:
    """Where a fingerprint has several contents: the number of each block's content among them."""
    block = _blocks(block_bytes, lambda b: F.struct(fingerprint(b).alias("print"), b.alias("block")))
    shared = (body.select("doc_id", "sha", F.posexplode(block).alias("pos", "b"))
              .select("doc_id", "sha", "pos", "b.*").join(clashes, "print", "left_semi"))
    order = Window.partitionBy("print").orderBy("block")
    numbered = (shared.select("print", "block").distinct()
                .withColumn("version", F.row_number().over(order)))
    return shared.join(numbered, ["print", "block"]).select("doc_id", "sha", "pos", "version").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents of equal text; of each group the largest ``doc_id`` stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per
    document, dropped ones included. A null id stays only if its whole group has no other id. Of rows repeated with the
    id that stays, one is kept.
    """
    names = saved(text_names(docs, id_col, text_col, block_bytes), "text-names")
    # Written first, so that the join can split a text that very many documents have.
    groups = saved(names.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")), "text-groups")
    return (names.join(groups, ["blocks", "name"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))
