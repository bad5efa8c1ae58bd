"""Lasting names for written tables, in the session's catalog.

A refresh writes its tables into a new folder and points the names there once all are
complete, so readers of a name never meet a half-written table. The tables are external:
taking a name away, or pointing it elsewhere, leaves the files where they are. With a
shared metastore the names outlive the application; otherwise they last as long as it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def name_table(spark: SparkSession, database: str, name: str, path: str, schema: StructType,
               partition_by: list[str] | None = None) -> DataFrame:
    """Point ``database.name`` at the Parquet files under ``path`` and return the table.

    ``schema`` names the columns to show; others in the files stay hidden. Columns of
    ``partition_by`` come last and are read from the folder names.
    """
    partition_by = partition_by or []
    ordered = [f for f in schema if f.name not in partition_by] + [schema[c] for c in partition_by]
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in ordered)
    parts = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    table, location = _quoted(database, name), path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def drop_name(spark: SparkSession, database: str, name: str) -> None:
    """Forget a named table; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(database, name)}")
