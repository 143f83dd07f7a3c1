"""Keeps a published search index up to date with the fewest actions.

What was published is remembered as one digest per document. Comparing today's documents with it tells which to index and which
to delete; everything else is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.search import INDEX
from roadlens.runtime import saved

PUBLISHED_SCHEMA = "doc_id string, digest binary, generation long, slot int"


def with_digest(docs: DataFrame) -> DataFrame:
    """Add ``digest``, of all fields but the id: equal contents, nulls included, give equal digests."""
    fields = F.to_json(F.struct(*[c for c in docs.columns if c != "doc_id"]), {"ignoreNullFields": "false"})
    return docs.withColumn("digest", F.unhex(F.sha2(fields, 256)))


class PublishedIndex:
    """The digests of what an index holds, in a folder with two slots: a new state never overwrites the one in force."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _states(self) -> DataFrame:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        if not path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return self._spark.createDataFrame([], PUBLISHED_SCHEMA)
        return self._spark.read.schema(PUBLISHED_SCHEMA).parquet(self._folder)

    def _latest(self) -> int:
        return self._states().agg(F.max("generation")).first()[0] or 0

    def read(self) -> DataFrame:
        """``doc_id`` and ``digest`` of every published document; none before the first publication."""
        # A state begins with a row without an id, so that an index without documents has one too.
        return self._states().where((F.col("generation") == self._latest()) & F.col("doc_id").isNotNull()).select("doc_id", "digest")

    def remember(self, digests: DataFrame) -> None:
        """Make ``digests`` the state in force."""
        generation = self._latest() + 1
        start = self._spark.createDataFrame([(None, None)], "doc_id string, digest binary")
        (digests.select("doc_id", "digest").union(start).withColumn("generation", F.lit(generation).cast("long"))
         .write.mode("overwrite").parquet(f"{self._folder}/slot={generation % 2}"))


def changed_documents(docs: DataFrame, published: DataFrame) -> DataFrame:
    """``doc_id``, ``action`` (``index`` or ``delete``) and, to index, the whole ``document`` as JSON; unchanged documents give no row."""
    today = with_digest(docs).select("doc_id", "digest", F.to_json(F.struct(*docs.columns)).alias("document"))
    before = published.withColumnRenamed("digest", "published")
    action = F.when(F.col("digest").isNull(), "delete").when(~F.col("digest").eqNullSafe(F.col("published")), "index")
    return (today.join(before, "doc_id", "full").withColumn("action", action).where("action is not null")
            .select("doc_id", "action", "document"))


def write_changes(changes: DataFrame, uri: str, index: str = INDEX, max_actions: int = 1000) -> None:
    """Write bulk files with at most ``max_actions`` actions each. An index action is followed by its document, a delete stands alone."""
    target = F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"))
    line = F.when(F.col("action") == "delete", F.to_json(F.struct(target.alias("delete")))).otherwise(F.to_json(F.struct(target.alias("index"))))
    (changes.select(F.concat_ws("\n", line, "document").alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", max_actions).text(uri))


def publish_changes(docs: DataFrame, index: PublishedIndex, bulk: str) -> DataFrame:
    """Write bulk files that bring the index to ``docs`` and remember them as published; returns the actions taken.

    The state changes only after the files are complete: if a run fails between the two, the next writes the same actions again, which
    is harmless.
    """
    changes = saved(changed_documents(docs, index.read()), "changed-documents")
    write_changes(changes, bulk)
    index.remember(with_digest(docs))
    return changes.select("doc_id", "action")
