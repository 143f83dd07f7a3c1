"""The accident pipeline's jobs: sources -> messages -> raw -> curated -> SQL table and search.

Every job takes ``(spark, tables_dir)``: the folder holding the input tables. Jobs that write
output do so under a fresh run folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); the returned DataFrame reads what was written, or the job's result.

Stage overview::

    source lines --prepare--> cleaned CSV --publish--> topic --ingest (stream)--> raw Parquet (year=)
      raw --curate--> curated Parquet (an=, dep=) --register--> SQL table
                                                  --export-->   bulk search documents
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import is_json_object
from roadlens.operators import features, ml, search
from roadlens.operators.curation import curate, raw_key_counts
from roadlens.operators.quality import distinct_rows
from roadlens.operators.stats import pairwise_correlation
from roadlens.runtime import new_run_dir, saved
from roadlens.schema import CANONICAL_COLUMNS, CATEGORICAL_CODES, MESSAGE_SCHEMA, SOURCE_LINES_SCHEMA
from roadlens.sources import catalog, csv_files, curated as curated_io, line_repair, source_files, topics, yearly
from roadlens.sources.raw import clean_null_tokens, read_raw, read_raw_clean
from roadlens.sources.tables import read_table
from roadlens.streaming import ingest, landing, reports as stream_reports, scoring
from roadlens.plans.reports import curated as read_curated_table, labels as read_labels

CLEANED_COLUMNS = (*CANONICAL_COLUMNS, "file_name", "line_no")


def source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_lines", SOURCE_LINES_SCHEMA)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accident_messages", MESSAGE_SCHEMA)


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table as a stream. The stream source takes a folder, or a pattern: this one names the table
    whether it is one file or a folder of part files."""
    return topics.read_topic_stream(spark, f"{tables_dir.rstrip('/')}/accident_messages.parque[t]")


# ---- source files -------------------------------------------------------------------------------

def cleaned_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed source lines aligned by header name to the 16 canonical columns."""
    return source_files.align_by_name(source_files.parsed_lines(source_lines(spark, tables_dir)))


def write_prepared(cleaned: DataFrame, quarantined: DataFrame, out: str) -> None:
    """Write the cleaned table as Latin-1 `;` CSV and the quarantined lines beside it."""
    csv_files.write_csv(cleaned, f"{out}/cleaned")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")


def prepare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the yearly source files into the cleaned table; malformed lines set aside."""
    out = new_run_dir(spark, "prepare_sources")
    parsed = source_files.parsed_lines(source_lines(spark, tables_dir))
    source_files.align_by_name(parsed).write.parquet(f"{out}/rows")
    cleaned = spark.read.parquet(f"{out}/rows")
    write_prepared(cleaned, source_files.malformed_lines(parsed), out)
    return cleaned


def combine_csv_files(spark: SparkSession, paths: str | list[str], out: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Combine yearly CSV files on disk into one cleaned dataset at ``out``, whatever their dialects.

    ``out/cleaned`` gets the rows as one Latin-1 `;` dataset and ``out/quarantine`` the lines set aside; both replace
    earlier output. Returns ``file_name`` and the 16 canonical columns.
    """
    # Numbering lines sorts the whole input, so it is done once, not for each of the outputs.
    parsed = source_files.parsed_lines(saved(source_files.read_source_files(spark, paths, encoding), "numbered-lines"))
    cleaned = saved(source_files.align_by_name(parsed), "combined-rows")
    write_prepared(cleaned, source_files.malformed_lines(parsed), out)
    return cleaned.select("file_name", *CANONICAL_COLUMNS)


def repair_broken_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover lines that an unquoted separator broke: they join the cleaned table, all other malformed lines stay in quarantine."""
    out = new_run_dir(spark, "repair_lines")
    parsed = source_files.parsed_lines(source_lines(spark, tables_dir))
    repaired = saved(line_repair.repaired_lines(parsed), "repaired-lines")
    left = source_files.malformed_lines(parsed).join(repaired.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_anti")
    write_prepared(source_files.align_by_name(parsed).unionByName(repaired), left, out)
    return repaired


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_files.malformed_lines(source_files.parsed_lines(source_lines(spark, tables_dir)))


def detect_file_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_files.file_dialects(source_lines(spark, tables_dir))


def union_by_name_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_files.union_columns(source_lines(spark, tables_dir))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_files.align_by_position(source_files.parsed_lines(source_lines(spark, tables_dir)))


def drop_row_at(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Remove the row at ``position`` (default: the middle row) and write the remaining table."""
    parsed = source_files.parsed_lines(source_lines(spark, tables_dir))
    run = new_run_dir(spark, "drop_row_at")
    source_files.align_by_name(parsed, first_field="first_field").write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    if position is None:
        position = rows.count() // 2
    removed, remaining = source_files.drop_row_at(rows, position, "first_field")
    remaining.write.mode("overwrite").parquet(f"{run}/remaining")
    return removed


def cleaned_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as CSV and read it back as text."""
    out = f"{new_run_dir(spark, 'cleaned_csv')}/cleaned"
    csv_files.write_csv(cleaned_sources(spark, tables_dir), out)
    return csv_files.read_csv_text(spark, out, CLEANED_COLUMNS, typed={"line_no": SOURCE_LINES_SCHEMA["line_no"].dataType})


# ---- messages and ingest --------------------------------------------------------------------------

def publish_accident_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every cleaned row as a keyless JSON message on the topic; read the topic back."""
    topic_dir = f"{new_run_dir(spark, 'publish')}/topic"
    msgs = topics.to_messages(cleaned_sources(spark, tables_dir), carry=("file_name", "line_no"))
    topics.publish(msgs, path=topic_dir)
    return spark.read.parquet(topic_dir).select("file_name", "line_no", "value")


def ingest_from_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned source rows through the message topic into raw rows partitioned by year."""
    return landed_sources(spark, cleaned_sources(spark, tables_dir))


def landed_sources(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Publish cleaned rows on a topic of their own and land them from there; returns the raw rows."""
    run = new_run_dir(spark, "ingest_files")
    msgs = topics.to_messages(cleaned)
    topics.publish(msgs, path=f"{run}/topic")
    paths = ingest.IngestPaths(f"{run}/landing")
    ingest.run_ingest(topics.read_topic_stream(spark, f"{run}/topic"), paths)
    return ingest.read_landed(spark, paths.raw).select(*CANONICAL_COLUMNS, "year")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.decoded(messages(spark, tables_dir))


def message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: arrivals, null, malformed and decodable values, repeats, time span."""
    ok = F.coalesce(is_json_object("value"), F.lit(False))
    msgs = messages(spark, tables_dir).select("msg_partition", "msg_ts", F.isnull("value").alias("_null"), ok.alias("_ok"),
                                              F.when(ok, F.sha2("value", 256)).alias("_digest"))
    # One row per payload and partition, with a digest in place of the text. A repeat is any occurrence of
    # a payload after its first, which lies in the lowest partition that holds it.
    per_payload = msgs.groupBy("_digest", "msg_partition", "_null", "_ok").agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"))
    is_first = F.col("msg_partition") == F.min("msg_partition").over(Window.partitionBy("_digest"))
    counted = per_payload.withColumn("_again", F.when(F.col("_ok"), F.col("n") - is_first.cast("int")).otherwise(0))
    return counted.groupBy("msg_partition").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("_null"), F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(~F.col("_null") & ~F.col("_ok"), F.col("n")).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("_ok"), F.col("n")).otherwise(0)).alias("decoded"),
        F.sum("_again").alias("repeats"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def land_raw(landed: DataFrame, uri: str, max_records_per_file: int = 1_000_000) -> None:
    """Replace the raw folder at ``uri`` with landed rows partitioned by each row's own year."""
    n = landed.sparkSession.sparkContext.defaultParallelism
    (landed.hint("rebalance", n, "year").write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file).partitionBy("year").parquet(uri))


def land_raw_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-land decodable messages by year; report rows per year partition from the output."""
    out = f"{new_run_dir(spark, 'land_raw')}/raw"
    land_raw(landing.land_messages(messages(spark, tables_dir)), out)
    landed = ingest.read_landed(spark, out)
    return landed.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def tidy_raw(raw: DataFrame, uri: str) -> DataFrame:
    """Rewrite raw rows to the new folder ``uri``: every row once, in its own year's directory, in few files.

    The old table is only read, so it stays whole; readers move to ``uri`` once this returns. Returns, per year directory of
    the new table, its ``rows``, the surplus copies ``dropped``, and the rows ``moved`` there from other directories.
    """
    kept = saved(distinct_rows(raw), "tidy_raw")
    land_raw(kept.select(*CANONICAL_COLUMNS, "year"), uri)
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("dropped"), F.count_if(~F.col("in_place")).alias("moved"))


def tidy_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landed raw table without copies and misfiled rows; report what changed per year."""
    return tidy_raw(read_raw(spark, tables_dir), f"{new_run_dir(spark, 'tidy_raw')}/raw")


def ingest_accident_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into raw Parquet by year (quarantining undecodable messages)."""
    paths = ingest.IngestPaths(new_run_dir(spark, "ingest_stream"))
    ingest.run_ingest(message_stream(spark, tables_dir), paths)
    return ingest.read_landed(spark, paths.raw).select(*CANONICAL_COLUMNS, "year")


def land_messages_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into raw Parquet by year, each payload once however often it was sent."""
    paths = ingest.IngestPaths(new_run_dir(spark, "ingest_once"))
    ingest.run_ingest(message_stream(spark, tables_dir), paths, once=True)
    return ingest.read_landed(spark, paths.raw).select(*CANONICAL_COLUMNS, "year")


def score_incoming_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the severity of every accident on the topic with the model learned from labelled accidents."""
    run = new_run_dir(spark, "score_messages")
    rows = ml.severity_rows(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    ml.fit_severity(rows.where(~ml.is_test_row())).save(f"{run}/model")
    # The stream uses the saved model, so that a restart scores with the same one.
    model = PipelineModel.load(f"{run}/model")
    scoring.start_scoring(message_stream(spark, tables_dir), model, f"{run}/scores", f"{run}/_checkpoint").awaitTermination()
    return scoring.read_scores(spark, f"{run}/scores")


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = ingest.IngestPaths(new_run_dir(spark, "ingest_stream"))
    ingest.run_ingest(message_stream(spark, tables_dir), paths)
    return ingest.read_quarantine(spark, paths.quarantine)


def stream_department_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_counts")
    q = stream_reports.start_running_counts(message_stream(spark, tables_dir), f"{run}/counts",
                                            f"{run}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/counts").select("dep", "year", "n")


def stream_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_late")
    q = stream_reports.start_late_tracker(message_stream(spark, tables_dir), f"{run}/late", f"{run}/_checkpoint")
    q.awaitTermination()
    return stream_reports.read_late_report(spark, f"{run}/late")


def stream_latest_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_latest")
    q = stream_reports.start_latest_by_id(message_stream(spark, tables_dir), f"{run}/latest",
                                          f"{run}/_checkpoint")
    q.awaitTermination()
    return stream_reports.read_latest_by_id(spark, f"{run}/latest")


# ---- curation -------------------------------------------------------------------------------------

def curate_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the raw table and write it partitioned by year and department; read it back."""
    out = f"{new_run_dir(spark, 'curate')}/curated"
    raw = read_raw_clean(spark, tables_dir)
    curated_io.write_curated(curate(raw, century=2000), out, key_counts=raw_key_counts(raw, 2000))
    return curated_io.read_curated(spark, out)


def load_yearly_delivery(spark: SparkSession, tables_dir: str, table: str, year: int = 2020) -> DataFrame:
    """Load the source files of ``year`` into the curated folder ``table``, replacing that year only.

    Returns rows per year and department of the whole table, and which of them were loaded now.
    """
    lines = source_lines(spark, tables_dir).where(F.col("file_name").like(f"caracteristique-{int(year)}-%.csv"))
    delivered = landed_sources(spark, source_files.align_by_name(source_files.parsed_lines(lines)))
    loaded = yearly.load_year(spark, clean_null_tokens(delivered), table, year)
    counts = curated_io.read_curated(spark, table).groupBy("an", "dep").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("loaded", F.lit(loaded) & (F.col("an") == year))


def publish_curated(spark: SparkSession, curated: DataFrame, schema_name: str = "accidents_db",
                    table: str = "accidents", key_counts: DataFrame | None = None) -> str:
    """Write curated rows partitioned by (an, dep) and register them as an external SQL table."""
    run = new_run_dir(spark, "register")
    curated_io.write_curated(curated, f"{run}/curated", key_counts=key_counts)
    return catalog.register_external_table(spark, schema_name, table, f"{run}/curated",
                                           schema_location=f"{run}/warehouse/{schema_name}.db")


def register_curated_table(spark: SparkSession, tables_dir: str, schema_name: str = "accidents_db",
                           table: str = "accidents") -> DataFrame:
    cur = read_curated_table(spark, tables_dir)
    qualified = publish_curated(spark, cur, schema_name, table, curated_io.key_counts(cur))
    return spark.sql(f"SELECT an, dep, count(*) AS n FROM {qualified} GROUP BY an, dep")


def curated_row_count(spark: SparkSession, tables_dir: str, schema_name: str = "accidents_db",
                      table: str = "accidents") -> DataFrame:
    cur = read_curated_table(spark, tables_dir)
    qualified = publish_curated(spark, cur, schema_name, table, curated_io.key_counts(cur))
    return spark.sql(f"SELECT count(*) AS n FROM {qualified}")


def export_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bulk-index files of the curated documents; return the documents read from them."""
    run = new_run_dir(spark, "search_export")
    stats = search.write_bulk_files(read_curated_table(spark, tables_dir), f"{run}/bulk")
    search.write_report(spark, stats, f"{run}/report")
    return search.read_bulk_documents(spark, f"{run}/bulk")


def publish_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bulk files with the index mapping beside them; report how documents fill each mapped field."""
    run = new_run_dir(spark, "search_index")
    curated = read_curated_table(spark, tables_dir)
    search.write_mapping(spark, f"{run}/mapping")
    search.write_bulk_files(curated, f"{run}/bulk")
    return search.mapped_fields(curated)


def full_accident_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain in one session; returns the per-stage row counts of this run."""
    run = new_run_dir(spark, "full_refresh")
    parsed = source_files.parsed_lines(source_lines(spark, tables_dir))
    cleaned = source_files.align_by_name(parsed)
    write_prepared(cleaned, source_files.malformed_lines(parsed), f"{run}/prepared")
    cleaned_back = csv_files.read_csv_text(spark, f"{run}/prepared/cleaned", CLEANED_COLUMNS)
    topics.publish(topics.to_messages(cleaned_back), path=f"{run}/topic")
    paths = ingest.IngestPaths(f"{run}/landing")
    ingest.run_ingest(topics.read_topic_stream(spark, f"{run}/topic"), paths)
    raw = ingest.read_landed(spark, paths.raw)
    raw = clean_null_tokens(raw)
    qualified = publish_curated(spark, curate(raw), "accidents_refresh", "accidents",
                                key_counts=raw_key_counts(raw))
    docs = f"{run}/search"
    stats = search.write_bulk_files(spark.table(qualified), docs)
    counts = [
        ("cleaned_rows", spark.read.parquet(f"{run}/topic").count()),
        ("raw_rows", ingest.read_landed(spark, paths.raw).count()),
        ("curated_rows", spark.table(qualified).count()),
        ("documents", int(stats["written"])),
    ]
    return spark.createDataFrame(counts, "stage string, n_rows long")


# ---- features and models --------------------------------------------------------------------------

def string_index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_curated_table(spark, tables_dir)
    model = features.fit_index(cur, CATEGORICAL_CODES, "_idx")
    return features.apply_index(model, cur, CATEGORICAL_CODES, "_idx").select(
        "Num_Acc", *[f"{c}_idx" for c in CATEGORICAL_CODES])


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_curated_table(spark, tables_dir).select("Num_Acc", *CATEGORICAL_CODES)
    encoded, model = features.encode_categoricals(cur, CATEGORICAL_CODES, "_vec")
    features.save_encoder(model, f"{new_run_dir(spark, 'encoders')}/model")
    return encoded.select("Num_Acc", *CATEGORICAL_CODES, *[f"{c}_vec" for c in CATEGORICAL_CODES])


def ml_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_vectors(read_curated_table(spark, tables_dir))


def classify_lighting(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred, _ = ml.classify_lighting(read_curated_table(spark, tables_dir))
    return pred


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred, _ = ml.classify_severity(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    return pred


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred, _ = ml.classify_severity(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    return ml.classification_metrics(pred)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ml.severity_rows(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    model = ml.fit_severity(rows.where(~ml.is_test_row()))
    return ml.feature_importance(spark, model)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ml.severity_rows(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    return pairwise_correlation(rows, ("lat", "long", "hour", "mois", "jour", "grav"))


def tune_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = ml.tune_severity(read_curated_table(spark, tables_dir), read_labels(spark, tables_dir))
    return spark.createDataFrame(scores, "num_trees int, max_depth int, score double, chosen boolean")
