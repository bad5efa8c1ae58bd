"""Batch sources and sinks.

Raw inputs arrive either as headerless CSV (the shop's export format) or as
Parquet tables carrying the same text columns; both are read with a declared
schema. Derived tables are written by path under a warehouse folder, each write
fully replacing the previous version, and named as temporary views so SQL can
query them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart import schemas

# Declared schema of each named input table.
INPUT_SCHEMAS = {
    "behavior_log": schemas.BEHAVIOR_RAW,
    "category": schemas.CATEGORY_RAW,
    "live_events": schemas.LIVE_MESSAGE,
    "submissions": schemas.SUBMISSION,
    "search_requests": schemas.SEARCH_REQUEST,
    "serving_cells": schemas.SERVING_CELL,
    "item_prices": schemas.ITEM_PRICE,
}


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headerless, comma separated, double quoted text; a doubled quote escapes a quote, and
    short rows keep their trailing fields null.

    Files are cut at line ends and read by many tasks. A quoted field may hold line breaks,
    though, and then its record must not be cut. Such files have a line with an odd number of
    quotes; they alone are read whole, by one task each.
    """
    reader = (spark.read.schema(schema).option("header", "false").option("sep", ",").option("quote", '"')
              .option("escape", '"').option("mode", "PERMISSIVE"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path)
    # Most lines have no quote; only the others are counted through.
    odd = lines.where(F.col("value").contains('"')).where(quotes % 2 == 1)
    whole = [r["file"] for r in odd.select(F.input_file_name().alias("file")).distinct().collect()]
    cut = [f for f in lines.inputFiles() if f not in set(whole)]
    parts = [reader.option("multiLine", str(multi).lower()).csv([unquote(f) for f in names])
             for names, multi in ((cut, False), (whole, True)) if names]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw behaviour log: five text fields, empty fields read as null."""
    return _read_csv(spark, path, schemas.BEHAVIOR_RAW)


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """The category dimension: code and shelf name, quoted fields may hold commas and line breaks."""
    return _read_csv(spark, path, schemas.CATEGORY_RAW)


# The tables that the shop also exports as CSV, and their readers.
CSV_READERS = {"behavior_log": read_behavior_csv, "category": read_category_csv}


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the shop's input tables under ``data_dir``, stored as ``NAME.parquet``. With
    the format ``csv``, the log and the categories are read from ``NAME.csv`` instead."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown input format {fmt!r}")
    if fmt == "csv" and name in CSV_READERS:
        return CSV_READERS[name](spark, f"{data_dir.rstrip('/')}/{name}.csv")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Tables written by path under one folder, optionally registered as views."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_table(self, df: DataFrame, name: str, *, partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None, fmt: str | None = None,
                    varied: tuple[str, ...] = ()) -> DataFrame:
        """Create or fully replace table ``name`` and return it read back.

        ``sort_by`` range-partitions and sorts the rows by key, so readers that
        look up keys skip row groups by their min/max statistics. Columns of
        ``varied`` seldom repeat a value within a file; they are written without
        a dictionary, which would cost time and save no room.
        """
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = df.write.format(fmt or self.fmt).mode("overwrite").options(
            **{f"parquet.enable.dictionary#{c}": "false" for c in varied})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.read_table(name, fmt=fmt)

    def read_table(self, name: str, *, fmt: str | None = None) -> DataFrame:
        df = self.spark.read.format(fmt or self.fmt).load(self.path(name))
        df.createOrReplaceTempView(name)
        return df

    def drop_table(self, name: str) -> None:
        """Forget the view; the files stay where they are."""
        self.spark.catalog.dropTempView(name)


def register_views(**frames: DataFrame) -> None:
    """Name DataFrames so that ``spark.sql`` can query them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def read_if_present(spark: SparkSession, path: str, schema, base_path: str | None = None) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if there is no such path. Any other
    failure is raised, so that damaged tables are never taken for missing ones."""
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
