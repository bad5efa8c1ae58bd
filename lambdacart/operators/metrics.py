"""Counters and traffic metrics over the cleaned or enriched log.

Every metric is a declarative aggregation, so Spark combines rows map-side before
shuffling: a category or user holding a large share of rows costs one partial
row per task, not a hot reducer. Distinct counts are exact (Spark's expand-based
two-level aggregation); ``approx`` has the cheap sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW, BehaviorWindow
from lambdacart.functions.behavior import behavior_counts, is_behavior
from lambdacart.functions.epoch import epoch_day, epoch_hour_of_day
from lambdacart.schemas import COUNTERS


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_day("behavior_timestamp"))


def category_behavior_counts(enriched: DataFrame) -> DataFrame:
    """pv, fav, cart and buy per category name; codes sharing a name add up."""
    return enriched.groupBy("category_desc").agg(*behavior_counts())


def user_behavior_counts(cleaned: DataFrame) -> DataFrame:
    """pv, fav, cart and buy per user over the cleaned (not enriched) log."""
    return cleaned.groupBy("user_id").agg(*behavior_counts())


def total_users(user_counts: DataFrame) -> DataFrame:
    return user_counts.agg(F.count(F.lit(1)).alias("total_users"))


def total_pv_uv(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count_if(is_behavior("pv")).alias("pv"),
                       F.count_distinct("user_id").alias("uv"))


def daily_pv_uv(cleaned: DataFrame) -> DataFrame:
    return (with_day(cleaned).groupBy("day")
            .agg(F.count_if(is_behavior("pv")).alias("pv"), F.count_distinct("user_id").alias("uv"))
            .orderBy("day"))


def repurchase_rate(user_counts: DataFrame) -> DataFrame:
    """Users with more than one buy over users with at least one; null without buyers."""
    return user_counts.agg(F.try_divide(F.count_if(F.col("buy") > 1).cast("double"),
                                        F.count_if(F.col("buy") > 0).cast("double"))
                           .alias("repurchase_rate"))


def daily_category_behavior(enriched: DataFrame) -> DataFrame:
    return with_day(enriched).groupBy("day", "category_desc").agg(*behavior_counts())


def hourly_behavior_profile(cleaned: DataFrame) -> DataFrame:
    hour = epoch_hour_of_day("behavior_timestamp").alias("hour")
    return cleaned.groupBy(hour).agg(*behavior_counts(), F.count(F.lit(1)).alias("rows"))


def category_conversion_rates(category_counts: DataFrame) -> DataFrame:
    """fav, cart and buy per page view; null when a name has no page view."""
    pv = F.col("pv").cast("double")
    rates = {f"{k}_rate": F.when(F.col("pv") != 0, F.col(k) / pv) for k in ("fav", "cart", "buy")}
    return category_counts.select("category_desc", "pv", *[c.alias(n) for n, c in rates.items()])


def user_funnel(cleaned: DataFrame) -> DataFrame:
    """Distinct users per behaviour and those with both a view and a buy.

    Collapses to one row per user first (an aggregation that combines map-side),
    then counts users.
    """
    per_user = cleaned.groupBy("user_id").agg(
        *[F.max(is_behavior(k)).alias(k) for k in COUNTERS])
    return per_user.agg(
        F.count_if("pv").alias("viewers"), F.count_if("fav").alias("favouriters"),
        F.count_if("cart").alias("carters"), F.count_if("buy").alias("buyers"),
        F.count_if(F.col("pv") & F.col("buy")).alias("view_and_buy"))


def item_behavior_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("item_id").agg(*behavior_counts(), F.count_distinct("user_id").alias("users"))


def category_buyers(enriched: DataFrame) -> DataFrame:
    """Distinct visitors and buyers per name, from one row per (name, user)."""
    per_user = enriched.groupBy("category_desc", "user_id").agg(
        F.max(is_behavior("buy")).alias("bought"))
    return per_user.groupBy("category_desc").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("buyers"))


def user_top_category(enriched: DataFrame) -> DataFrame:
    """Each user's name with most rows; ties go to the smallest name.

    The pick is a min over (-rows, name) structs, an aggregate that merges
    partially, so a very heavy user never gathers its rows in one place.
    """
    per_pair = enriched.groupBy("user_id", "category_desc").agg(F.count(F.lit(1)).alias("rows"))
    best = per_pair.groupBy("user_id").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("category_desc"))).alias("b"))
    return best.select("user_id", F.col("b.category_desc").alias("category_desc"),
                       (-F.col("b.neg_rows")).alias("rows"))


def item_repurchase_rate(cleaned: DataFrame) -> DataFrame:
    buys = cleaned.where(is_behavior("buy")).groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_item = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"),
                                           F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return per_item.withColumn("rate", F.col("repeat_buyers") / F.col("buyers").cast("double"))


def daily_new_buyers(cleaned: DataFrame) -> DataFrame:
    first = cleaned.where(is_behavior("buy")).groupBy("user_id").agg(
        F.min("behavior_timestamp").alias("first_buy"))
    return (first.groupBy(epoch_day("first_buy").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_buyers")))


def user_activity_span(cleaned: DataFrame) -> DataFrame:
    return with_day(cleaned).groupBy("user_id").agg(
        F.count_distinct("day").cast("int").alias("active_days"),
        F.min("behavior_timestamp").alias("first_ts"),
        F.max("behavior_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"))


def cart_abandonment(cleaned: DataFrame) -> DataFrame:
    """(user, item) pairs whose latest cart add has no buy at or after it.

    One aggregation per pair: the latest cart and the latest buy decide it.
    """
    ts = F.col("behavior_timestamp")
    pairs = cleaned.groupBy("user_id", "item_id").agg(
        F.max(F.when(is_behavior("cart"), ts)).alias("last_cart_ts"),
        F.max(F.when(is_behavior("buy"), ts)).alias("last_buy_ts"))
    abandoned = F.col("last_cart_ts").isNotNull() & (
        F.col("last_buy_ts").isNull() | (F.col("last_buy_ts") < F.col("last_cart_ts")))
    return pairs.where(abandoned).select("user_id", "item_id", "last_cart_ts")


def view_to_buy_seconds(cleaned: DataFrame) -> DataFrame:
    """Seconds from the first view of a product to its first buy, per (user, item).

    The earliest view overall is the earliest at or before the first buy whenever
    any such view exists, so one aggregation suffices.
    """
    ts = F.col("behavior_timestamp")
    pairs = cleaned.groupBy("user_id", "item_id").agg(
        F.min(F.when(is_behavior("buy"), ts)).alias("first_buy_ts"),
        F.min(F.when(is_behavior("pv"), ts)).alias("min_pv_ts"))
    first_pv = F.when(F.col("min_pv_ts") <= F.col("first_buy_ts"), F.col("min_pv_ts"))
    return (pairs.where(F.col("first_buy_ts").isNotNull())
            .select("user_id", "item_id", "first_buy_ts", first_pv.alias("first_pv_ts"))
            .withColumn("seconds", F.col("first_buy_ts") - F.col("first_pv_ts")))


def purchase_paths(cleaned: DataFrame) -> DataFrame:
    """How often the products that users viewed, favourited or carted, in each
    combination, got bought. For a bought product only steps up to its first buy count.

    The earliest row of each kind decides both, so one aggregation per (user, item) does.
    """
    ts = F.col("behavior_timestamp")
    pairs = cleaned.where(F.col("behavior_type").isin(*COUNTERS)).groupBy("user_id", "item_id").agg(
        *[F.min(F.when(is_behavior(k), ts)).alias(k) for k in COUNTERS])
    bought = F.col("buy").isNotNull()
    steps = {"viewed": "pv", "favourited": "fav", "carted": "cart"}
    taken = [(F.col(k).isNotNull() & (~bought | F.coalesce(F.col(k) <= F.col("buy"), F.lit(False)))).alias(step)
             for step, k in steps.items()]
    counted = pairs.groupBy(*taken).agg(F.count(F.lit(1)).alias("pairs"), F.count_if(bought).alias("bought_pairs"))
    return counted.withColumn("buy_rate", F.col("bought_pairs") / F.col("pairs").cast("double"))


def session_behavior(cleaned: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's browsing sessions: a row more than ``gap_seconds`` after the one
    before it starts a new session.

    Rows of the same second are added up first, so even a user with a large part of
    the log brings at most one row per second of the window to the ordered pass.
    """
    ts = F.col("behavior_timestamp")
    seconds = cleaned.groupBy("user_id", "behavior_timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.max(is_behavior("buy")).alias("bought"))
    by_time = Window.partitionBy("user_id").orderBy("behavior_timestamp")
    before = F.lag(ts).over(by_time)
    marked = seconds.withColumn("_opens", F.when(before.isNull() | (ts - before > gap_seconds), ts))
    sessions = marked.withColumn("session_start", F.max("_opens").over(by_time))
    return sessions.groupBy("user_id", "session_start").agg(
        F.max(ts).alias("session_end"), F.sum("rows").alias("rows"),
        F.max_by("bought", ts).alias("ended_in_buy")).select(
        "user_id", "session_start", "session_end", (F.col("session_end") - F.col("session_start")).alias("seconds"),
        "rows", "ended_in_buy")


def user_retention(cleaned: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """For the users first seen on each day, how many were active on it and on every
    later day of the window; 0 where nobody came back."""
    days = with_day(cleaned).select("user_id", "day").distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("first_day", F.date_diff("day", "first_day").alias("later")).agg(
        F.count(F.lit(1)).alias("active"))
    # One small map per first day, from which days without anybody are filled in.
    cohorts = active.groupBy("first_day").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "active"))).alias("by_day"))
    filled = cohorts.select("first_day", "by_day", F.explode(F.sequence(
        F.lit(0), F.date_diff(F.lit(window.end), "first_day"))).alias("days_later"))
    users = filled.select("first_day", "days_later", F.col("by_day")[0].alias("cohort_users"),
                          F.coalesce(F.try_element_at("by_day", "days_later"), F.lit(0)).cast("bigint").alias("active_users"))
    return users.withColumn("rate", F.col("active_users") / F.col("cohort_users").cast("double"))


def category_daily_buy_change(enriched: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW,
                              names: DataFrame | None = None) -> DataFrame:
    """Buys per name for every day of the window, with the previous day's and the change.

    The day grid is generated per name (a name times the window's days), then
    equi-joined with the counted days; the lag runs per name over its few days.
    ``names`` are the log's category names (``category_desc``), where they are known
    already. Then only buys go through the log's de-duplication.
    """
    days = with_day(enriched.where(is_behavior("buy"))).where(F.col("day").between(F.lit(window.start), F.lit(window.end)))
    counted = days.groupBy("category_desc", "day").agg(F.count(F.lit(1)).alias("buy"))
    names = enriched.select("category_desc").distinct() if names is None else names
    grid = names.select("category_desc", F.explode(
        F.sequence(F.lit(window.start), F.lit(window.end), F.expr("interval 1 day"))).alias("day"))
    full = grid.join(counted, ["category_desc", "day"], "left").withColumn(
        "buy", F.coalesce(F.col("buy"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category_desc").orderBy("day")
    prev = F.lag("buy").over(w)
    return full.select("category_desc", "day", "buy", prev.alias("prev_buy")).withColumn(
        "change", F.col("buy") - F.col("prev_buy"))


def category_buy_share(category_counts: DataFrame) -> DataFrame:
    """Each name's share of all buys. The total is a scalar subquery: computed once,
    then used as a constant, with no join."""
    total = category_counts.agg(F.sum("buy")).scalar()
    share = F.when(total != 0, F.col("buy") / total.cast("double"))
    return category_counts.select("category_desc", "buy", share.alias("share"))
