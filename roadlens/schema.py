"""Column names and schemas of the accident tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 canonical accident fields, in the order of the cleaned source table.
CANONICAL_COLUMNS = (
    "Num_Acc", "an", "mois", "jour", "hrmn", "lum", "agg", "int",
    "atm", "col", "com", "adr", "gps", "lat", "long", "dep",
)

# The five small categorical codes that curation one-hot encodes.
CATEGORICAL_CODES = ("lum", "agg", "int", "atm", "col")

# Raw landed rows: every canonical field as text, plus the year directory and the batch file.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("batch_file", T.StringType())]
)

# Landed rows as written by ingest (no batch file column: the file name is Spark's).
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS]
    + [T.StructField("year", T.IntegerType())]
)

_VEC = T.ArrayType(T.DoubleType())

# Curated table, in stored column order; ``an`` and ``dep`` are the partition keys.
CURATED_SCHEMA = T.StructType([
    T.StructField("Num_Acc", T.StringType()),
    T.StructField("mois", T.IntegerType()),
    T.StructField("jour", T.IntegerType()),
    T.StructField("hrmn", T.StringType()),
    T.StructField("lum", T.StringType()),
    T.StructField("agg", T.StringType()),
    T.StructField("int", T.StringType()),
    T.StructField("atm", T.StringType()),
    T.StructField("col", T.StringType()),
    T.StructField("com", T.StringType()),
    T.StructField("adr", T.StringType()),
    T.StructField("gps", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("lum_ohe", _VEC),
    T.StructField("agg_ohe", _VEC),
    T.StructField("int_ohe", _VEC),
    T.StructField("atm_ohe", _VEC),
    T.StructField("col_ohe", _VEC),
    T.StructField("an", T.IntegerType()),
    T.StructField("dep", T.StringType()),
])
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
CURATED_PARTITION_KEYS = ("an", "dep")

# Message topic rows, as a Kafka source delivers them after casting key/value to text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

SOURCE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEVERITY_SCHEMA = T.StructType([
    T.StructField("Num_Acc", T.StringType()),
    T.StructField("grav", T.IntegerType()),
])
