"""The corpus operators applied to the tables of a folder, each as a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (block_names, centroids, fill_middle, kd_shards, mixing, near_duplicates, pieces, pivot_search,
                          repeated_bytes, token_spans, toxicity)
from roadlens.sources.tables import read_table

# Words each source gives: weights by sources in code-point order, and the size of the mix against all words.
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (3, 1, 2), 1.5, 2
SHARDS = 8


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in a mix of the sources with weights 3, 1, 2, half as large again as the corpus."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def held_out() -> F.Column:
    """Whether a document's label is kept for testing: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fitted_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return block_names.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return pieces.encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, split along source, language and length."""
    dimensions = {"source": kd_shards.text_code("source"), "lang": kd_shards.text_code("lang"),
                  "length": F.log1p(F.octet_length("text"))}
    return (kd_shards.shard_documents(read_table(spark, tables_dir, "documents"), dimensions, shards=SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others of highest inner product."""
    return pivot_search.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_spans.tokens_by_section(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests, with the digest of the text rebuilt from it."""
    moved = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in an earlier one, in strings of 50 bytes, and a digest of the rest."""
    cut = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors, with the distances summed over each and over all."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digests = [centroids.centroid_digest(c) for c in found.centroids]

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.members.select("vec_id", "cluster", "distance", of_cluster(found.inertias, "long").alias("cluster_inertia"),
                                F.lit(sum(found.inertias)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
