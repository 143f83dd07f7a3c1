"""Geo search documents from curated accidents, written as bulk-index files.

A document is keyed by the accident id (``doc_id``), so re-indexing replaces documents rather
than duplicating them. Bulk files hold an action line followed by the document line for each
document, at most ``max_docs`` documents per file, ready for a search engine's bulk endpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import NUMBER_PATTERN, finite_coordinates, geo_point

INDEX = "accidents"
DOC_FIELDS = ("an", "dep", "gps", "com", "hrmn", "adr", "lat", "long", "hour", "mois", "jour",
              "lum", "agg", "int", "atm", "col", "year",
              "lum_ohe", "agg_ohe", "int_ohe", "atm_ohe", "col_ohe")

_VEC = T.ArrayType(T.DoubleType())
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("an", T.IntegerType()), T.StructField("dep", T.StringType()),
    T.StructField("gps", T.StringType()), T.StructField("com", T.StringType()),
    T.StructField("hrmn", T.StringType()), T.StructField("adr", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType()),
    T.StructField("hour", T.IntegerType()), T.StructField("mois", T.IntegerType()),
    T.StructField("jour", T.IntegerType()), T.StructField("lum", T.StringType()),
    T.StructField("agg", T.StringType()), T.StructField("int", T.StringType()),
    T.StructField("atm", T.StringType()), T.StructField("col", T.StringType()),
    T.StructField("year", T.IntegerType()),
    *[T.StructField(f"{c}_ohe", _VEC) for c in ("lum", "agg", "int", "atm", "col")],
    T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()),
                                            T.StructField("lon", T.DoubleType())])),
])

# The index's fields and their types; one-hot vectors are stored but not indexed.
INDEX_FIELDS = {
    "an": "integer", "hour": "integer", "dep": "keyword", "gps": "keyword", "com": "keyword", "hrmn": "keyword",
    "adr": "text", "lat": "float", "long": "float", "lum_ohe": "float", "agg_ohe": "float", "int_ohe": "float",
    "atm_ohe": "float", "col_ohe": "float", "location": "geo_point",
}


def is_indexed(field: str) -> bool:
    return not field.endswith("_ohe")


def index_mapping() -> dict:
    """The mapping in the form index creation takes."""
    return {"mappings": {"properties": {
        name: {"type": kind} if is_indexed(name) else {"type": kind, "index": False}
        for name, kind in INDEX_FIELDS.items()}}}


def write_mapping(spark: SparkSession, uri: str) -> None:
    """Write the index mapping as one line of JSON text."""
    spark.createDataFrame([(json.dumps(index_mapping()),)], "value string").coalesce(1).write.mode("overwrite").text(uri)


def mapped_fields(curated: DataFrame) -> DataFrame:
    """Per mapped field: its type, whether it is indexed, and how many documents there are and fill it.

    A document fills a field if any of its valid rows does. Without documents every field has 0.
    """
    filled = {f: F.lit(True) if f == "location" else F.col(f).isNotNull() for f in INDEX_FIELDS}
    docs = (curated.where(finite_coordinates("lat", "long")).groupBy("Num_Acc")
            .agg(*[F.max(has).alias(f) for f, has in filled.items()]))
    counts = docs.agg(F.count(F.lit(1)).alias("documents"), *[F.count_if(f).alias(f) for f in INDEX_FIELDS])
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(kind).alias("type"), F.lit(is_indexed(f)).alias("indexed"),
                              F.col("documents"), F.col(f).alias("filled")) for f, kind in INDEX_FIELDS.items()])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


UNSIGNED_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def numeric_coordinate(c: str, limit: float, signed: bool = True) -> F.Column:
    """A text coordinate as double when it is a plain decimal within ``[-limit, limit]``.

    With ``signed=False`` a leading sign is rejected (the stricter digits-and-one-dot test).
    """
    text = F.col(c).cast("string")
    pattern = NUMBER_PATTERN if signed else UNSIGNED_NUMBER
    v = F.when(text.rlike(pattern), text.try_cast("double"))
    return F.when(v.between(-limit, limit), v)


def filter_coords_numeric(df: DataFrame, lat: str = "lat", lon: str = "long", signed: bool = True) -> DataFrame:
    """Rows whose coordinates are plain decimals within range (comma decimals, exponents,
    `nan`, empty and out-of-range values are dropped)."""
    return df.where(numeric_coordinate(lat, 90.0, signed).isNotNull()
                    & numeric_coordinate(lon, 180.0, signed).isNotNull())


def search_documents(curated: DataFrame) -> DataFrame:
    """One document per distinct id among rows with valid coordinates.

    When several valid rows share an id, the largest row is kept, so re-running yields the same
    document. This is one aggregate keyed by id, combined map-side.
    """
    valid = curated.where(finite_coordinates("lat", "long"))
    best = F.max(F.struct(*[F.col(c) for c in DOC_FIELDS])).alias("_d")
    docs = valid.groupBy(F.col("Num_Acc").alias("doc_id")).agg(best)
    return docs.select("doc_id", *[F.col(f"_d.{c}").alias(c) for c in DOC_FIELDS],
                       geo_point(F.col("_d.lat"), F.col("_d.long")).alias("location"))


def bulk_lines(docs: DataFrame, index: str = INDEX) -> DataFrame:
    """Each document as one text value: its index action line, a newline, the document line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"))
                                .alias("index")))
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(F.concat_ws("\n", action, body).alias("value"))


def write_bulk_files(curated: DataFrame, uri: str, index: str = INDEX, max_docs: int = 1000) -> dict:
    """Write bulk-index files for the curated rows' documents and report read/valid/written counts.

    Counting rides on the write itself (``observe``), so it costs no extra pass.
    """
    obs_in = Observation("read")
    obs_out = Observation("written")
    rows = curated.observe(obs_in, F.count(F.lit(1)).alias("read"),
                           F.count_if(finite_coordinates("lat", "long")).alias("valid"))
    docs = search_documents(rows).observe(obs_out, F.count(F.lit(1)).alias("written"))
    (bulk_lines(docs, index).write.mode("overwrite")
     .option("maxRecordsPerFile", max_docs).text(uri))
    return {**obs_in.get, **obs_out.get}


def write_report(spark: SparkSession, stats: dict, uri: str) -> None:
    """Write the export's counts (rows read, valid, documents written) as one JSON line."""
    row = {k: int(v) for k, v in stats.items()}
    spark.createDataFrame([row], "read long, valid long, written long").coalesce(1).write.mode(
        "overwrite").json(uri)


def read_bulk_documents(spark: SparkSession, uri: str) -> DataFrame:
    """The documents held in bulk files (document lines only), typed by ``DOCUMENT_SCHEMA``."""
    lines = spark.read.text(uri)
    docs = lines.where(~F.col("value").startswith('{"index"'))
    return docs.select(F.from_json("value", DOCUMENT_SCHEMA).alias("d")).select("d.*")
