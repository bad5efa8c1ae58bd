"""Category names that the same users buy in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.functions.behavior import is_behavior
from lambdacart.operators.joins import broadcast_if_small


def bought_categories(enriched: DataFrame) -> DataFrame:
    """(user_id, names): the distinct category names that each buyer bought in, sorted. A list
    is never longer than there are names."""
    return enriched.where(is_behavior("buy")).groupBy("user_id").agg(
        F.sort_array(F.collect_set("category_desc")).alias("names"))


def category_affinity(baskets: DataFrame) -> DataFrame:
    """Every pair of names that some buyer of ``baskets`` (user_id, names) has both of, with how
    many have each and both, and ``lift``, how much likelier that is than by chance.

    Each buyer's pairs are made one name at a time and counted in the task that makes them, so
    only one row per pair and task is shuffled, also for buyers of nearly every name.
    """
    firsts = baskets.select("names", F.posexplode("names").alias("place", "category_a"))
    pairs = firsts.select("category_a", F.explode(
        F.slice("names", F.col("place") + 2, F.size("names"))).alias("category_b"))
    both = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    each = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("buyers"))
    for side in "ab":
        both = both.join(broadcast_if_small(each.select(F.col("name").alias(f"category_{side}"),
                                                        F.col("buyers").alias(f"buyers_{side}")), label="buyers per name"),
                         f"category_{side}")
    everyone = baskets.agg(F.count(F.lit(1))).scalar()
    return both.select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both",
                       (F.col("buyers_both").cast("double") * everyone
                        / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))
