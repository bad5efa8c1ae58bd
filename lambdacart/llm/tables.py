"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart.config import new_workspace

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps then read the table instead of computing it again, also when an
    executor is lost. The folder is new for each call and outlives the session.
    """
    path = f"{new_workspace(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``df`` as one struct ``row`` beside the ``extra`` columns, so that
    working columns never clash with the caller's. ``select("row.*")`` undoes it."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
                     *(c.alias(name) for name, c in extra.items()))
