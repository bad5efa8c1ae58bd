"""The category dimension: the keyed map, its audits and enrichment of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def _usable(category: DataFrame) -> DataFrame:
    """Rows with a non-empty code and name."""
    return category.where((F.length("code") > 0) & (F.length("name") > 0))


def category_map(category: DataFrame) -> DataFrame:
    """One row per code: ``category_id`` and ``category_desc``, the greatest name of
    the code in binary order. The same map feeds batch and live enrichment, so a
    code named twice resolves the same way in both layers."""
    return (_usable(category).groupBy(F.col("code").alias("category_id"))
            .agg(F.max("name").alias("category_desc")))


def code_conflicts(category: DataFrame) -> DataFrame:
    """Codes with two or more distinct names, the names sorted, and the one kept."""
    return (_usable(category).groupBy("code")
            .agg(F.array_sort(F.collect_set("name")).alias("names"), F.max("name").alias("chosen"))
            .where(F.size("names") >= 2))


def enrich_with_category(cleaned: DataFrame, cmap: DataFrame,
                         max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                         broadcast: bool | None = None) -> DataFrame:
    """Inner join of the log's category_id to the map; unknown codes drop out.

    The map has one row per code, so no row is multiplied. It is broadcast when
    its measured size allows (or as ``broadcast`` decided earlier): the log is
    never shuffled for this join, and the category holding a tenth of all rows
    causes no skew.
    """
    side = broadcast_if_small(cmap, max_broadcast_bytes, "category map", decision=broadcast)
    joined = cleaned.join(side, "category_id", "inner")
    return joined.select("user_id", "item_id", "category_id", "category_desc", "behavior_type",
                         "behavior_timestamp", "behavior_date")


def unknown_category_codes(cleaned: DataFrame, cmap: DataFrame,
                           max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                           broadcast: bool | None = None) -> DataFrame:
    """Codes of the cleaned log missing from the map, with their rows and users."""
    side = broadcast_if_small(cmap.select("category_id"), max_broadcast_bytes, "category codes",
                              decision=broadcast)
    missing = cleaned.join(side, "category_id", "left_anti")
    return missing.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
