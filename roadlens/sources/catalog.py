"""Registering the curated folder as an external, partitioned SQL table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.schema import CURATED_PARTITION_KEYS, CURATED_SCHEMA

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return f"`{name}`"


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(spark: SparkSession, schema_name: str, table: str, location: str,
                            schema: StructType = CURATED_SCHEMA,
                            partition_by=CURATED_PARTITION_KEYS,
                            schema_location: str | None = None) -> str:
    """Create the schema and the external partitioned table if absent, then register partitions.

    An existing table at the same location is kept (not an error). An existing external table at
    another location is re-pointed: its catalog entry is dropped (its files are untouched) and
    created again at ``location``. Partition discovery (``recoverPartitions``) runs every time, so
    partitions written since the last registration become visible; without it a partitioned
    external table counts no rows. Returns the qualified table name.
    """
    db = _ident(schema_name)
    loc = f" LOCATION '{schema_location}'" if schema_location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {db}{loc}")
    qualified = f"{db}.{_ident(table)}"
    current = table_location(spark, qualified)
    if current is not None and _same_path(current, location):
        spark.catalog.refreshTable(f"{schema_name}.{table}")
    elif current is not None:
        if table_type(spark, qualified) != "EXTERNAL":
            raise ValueError(f"{schema_name}.{table} exists as a managed table elsewhere")
        spark.sql(f"DROP TABLE {qualified}")
    parts = ", ".join(_ident(c) for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(schema)}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(f"{schema_name}.{table}")
    return qualified


def _describe(spark: SparkSession, qualified: str) -> dict[str, str] | None:
    try:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    except Exception as err:
        if "TABLE_OR_VIEW_NOT_FOUND" in str(err):
            return None
        raise
    return {r.col_name: r.data_type for r in rows}


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """Where an existing table's files live, or None when there is no such table."""
    info = _describe(spark, qualified)
    return None if info is None else info.get("Location")


def table_type(spark: SparkSession, qualified: str) -> str | None:
    info = _describe(spark, qualified)
    return None if info is None else info.get("Type")


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        return p.rstrip("/")
    return norm(a) == norm(b)
