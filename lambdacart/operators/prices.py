"""Prices in force at a time, and what buyers spent by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW, BehaviorWindow
from lambdacart.functions.behavior import is_behavior
from lambdacart.functions.epoch import days_since, epoch_day
from lambdacart.functions.scores import rank_to_score
from lambdacart.operators.joins import broadcast_if_small
from lambdacart.operators.ranking import distributed_row_number
from lambdacart.operators.scoring import add_rf_scores


def price_periods(prices: DataFrame) -> DataFrame:
    """(item_id, price_cents, starts, ends): when each price was in force, in microseconds
    since 1970, the end excluded and null for the last one.

    Of entries with the same start the one entered last counts; entries without a price are
    ignored, so the price before them stays in force.
    """
    known = prices.where("price_cents is not null and item_id is not null and valid_from is not null")
    entries = known.groupBy("item_id", F.unix_micros("valid_from").alias("starts")).agg(
        F.max(F.struct("price_id", "price_cents")).getField("price_cents").alias("price_cents"))
    following = F.lead("starts").over(Window.partitionBy("item_id").orderBy("starts"))
    return entries.select("item_id", "price_cents", "starts", following.alias("ends"))


def with_prices(buys: DataFrame, periods: DataFrame) -> DataFrame:
    """``buys`` (item_id, behavior_timestamp, ...) plus ``price_cents``, null before the first price.

    At most one period fits, so no row is multiplied. Periods are broadcast when they are
    small. If not, both sides are shuffled by item, and adaptive execution splits the buys
    of a popular item over several tasks, each with a copy of that item's few periods.
    """
    side = broadcast_if_small(periods.withColumnRenamed("item_id", "_item"), label="price periods")
    second = F.col("behavior_timestamp") * 1_000_000
    in_force = (F.col("item_id") == F.col("_item")) & (F.col("starts") <= second) & (
        F.col("ends").isNull() | (second < F.col("ends")))
    return buys.join(side, in_force, "left").drop("_item", "starts", "ends")


def add_money_rank(buyers: DataFrame) -> DataFrame:
    """``buyers`` plus M_rank, the dense rank of M from the largest. Sums of money are about as
    many as buyers, so their distinct values are ranked by many tasks and joined back."""
    values = buyers.select("M", F.lit(0).alias("_all")).distinct()
    ranks = distributed_row_number(values, "_all", [F.col("M").desc()], "M_rank").select("M", F.col("M_rank").cast("int"))
    return buyers.join(broadcast_if_small(ranks, label="money ranks"), "M")


def rfm_scores(enriched: DataFrame, prices: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per buyer: recency R, frequency F, money M in cents, their scores and the sum of these."""
    buys = enriched.where(is_behavior("buy")).select("user_id", "item_id", "behavior_timestamp")
    per_user = with_prices(buys, price_periods(prices)).groupBy("user_id").agg(
        days_since(epoch_day(F.max("behavior_timestamp")), window.as_of).cast("int").alias("R"),
        F.count(F.lit(1)).alias("F"), F.coalesce(F.sum("price_cents"), F.lit(0)).cast("bigint").alias("M"))
    scored = add_rf_scores(add_money_rank(per_user)).withColumn("M_score", rank_to_score("M_rank"))
    return scored.select("user_id", "R", "F", "M", "M_rank", "R_score", "F_score", "M_score",
                         (F.col("score") + F.col("M_score")).cast("int").alias("score"))
