"""Orderings, top-k reports and repeatable previews.

Every ordering ends with the key, so ties never make a report change between
runs. ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
task keeps its best n rows, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.functions.behavior import is_behavior


def order_by_buys(counts: DataFrame, key: str) -> DataFrame:
    return counts.orderBy(F.col("buy").desc(), F.col(key).asc())


def top_buyers(user_counts: DataFrame, n: int = 10) -> DataFrame:
    return order_by_buys(user_counts, "user_id").limit(n)


def top_scored_users(scores: DataFrame, n: int = 5) -> DataFrame:
    return scores.orderBy(F.col("score").desc(), F.col("user_id").asc()).limit(n)


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """A few rows in a fixed order, so the sample is the same on every run."""
    return df.orderBy(*order).limit(n)


def top_items_per_category(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling items of each name, ranked 1 to n.

    Buys are counted per (name, item) first. The rank filter on a row_number
    window lets Spark insert a partial per-task limit ahead of the shuffle by
    name, so even the name holding a tenth of all rows sends at most n rows per
    task to its reducer.
    """
    buys = (enriched.where(is_behavior("buy"))
            .groupBy("category_desc", "item_id").agg(F.count(F.lit(1)).alias("buys")))
    w = Window.partitionBy("category_desc").orderBy(F.col("buys").desc(), F.col("item_id").asc())
    ranked = buys.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("category_desc", "rank", "item_id", "buys")
