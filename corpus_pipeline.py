"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus, stage by stage.

Each stage takes all documents that the one before it kept. ``run`` writes every stage's documents as
Parquet in the cluster's shared folder and reads them back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import block_names, mixing, near_duplicates, pieces, queries, toxicity
from roadlens.runtime import saved
from roadlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = queries.fitted_toxicity(docs, read_table(spark, tables_dir, "labels"))
    # Documents may have columns of their own under the names that scoring adds.
    apart = {c: f"_own_{c}" for c in ("score", "predicted") if c in docs.columns}
    scored = toxicity.with_toxicity(docs.withColumnsRenamed(apart), model).where("predicted = 0").drop("score", "predicted")
    return scored.withColumnsRenamed({own: c for c, own in apart.items()}).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``: ids may be missing or repeated. Written, so that it stays the same."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def _one_of_each(docs: DataFrame, groups: DataFrame, choice: Callable[[Column], Column], *order: Column) -> DataFrame:
    """Of each group (``_row``, ``group``) the row that ``choice`` takes in the given order."""
    kept = (docs.select("_row", "doc_id").join(groups, "_row").groupBy("group")
            .agg(choice(F.struct(*order, "_row")).getField("_row").alias("_row")).select("_row"))
    return docs.join(kept, "_row", "left_semi").drop("_row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id, or one without an id if none has one."""
    docs = _numbered(docs)
    groups = block_names.exact_duplicates(docs, "_row").select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    return _one_of_each(docs, groups, F.max, F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id."""
    docs = _numbered(docs)
    groups = near_duplicates.near_duplicates(docs, "_row").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    return _one_of_each(docs, groups, F.min, F.col("doc_id").isNull().alias("none"), F.col("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: a document taken twice stands twice.

    Texts differ by now, so id and text tell documents apart, also where ids are missing or repeated.
    """
    keyed = docs.withColumn("_key", F.concat_ws(" ", "doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary"))))
    taken = (mixing.mix_sources(keyed, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_MOST, id_col="_key")
             .where("taken > 0").select(F.col("doc_id").alias("_key"), (F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (keyed.join(taken, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return pieces.encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix), ("piece ids", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
