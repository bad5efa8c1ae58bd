"""Recency / frequency scoring of buyers.

R is the days from a buyer's last buy to ``as_of``; F is their number of buys.
Both are ranked over all buyers. A global rank written as one window would pull
every buyer into a single task; here only the distinct values are ranked (at most
one R per day of the window, and fewer than sqrt(2 x buys) distinct F values,
since distinct counts must add up to at most the number of buys), and the ranks
are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW, BehaviorWindow
from lambdacart.functions.behavior import behavior_counts, is_behavior
from lambdacart.functions.epoch import days_since, epoch_day
from lambdacart.functions.scores import quintile_score, rank_to_score
from lambdacart.schemas import COUNTERS, SCORE_COLUMNS, SCORE_TYPES


def recency_frequency(enriched: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per buyer of the enriched log: R (int) and F (bigint)."""
    buys = enriched.where(is_behavior("buy"))
    per_user = buys.groupBy("user_id").agg(F.max("behavior_timestamp").alias("_last"),
                                           F.count(F.lit(1)).alias("F"))
    return per_user.select("user_id", days_since(epoch_day("_last"), window.as_of).cast("int").alias("R"),
                           "F")


def dense_rank_of(df: DataFrame, col: str, descending: bool = False,
                  name: str | None = None) -> DataFrame:
    """Adds the dense rank of ``col`` over all rows, computed on its distinct values.

    Only for R and F, whose distinct values are provably few (see the module
    note: a few kilobytes for the window's days, and under 10 MB of F values even
    at 10^13 buys). They are ranked in one small window and broadcast back.
    """
    name = name or f"{col}_rank"
    order = F.col(col).desc() if descending else F.col(col).asc()
    values = df.select(col).distinct()
    ranked = values.select(col, F.dense_rank().over(Window.orderBy(order)).cast("int").alias(name))
    return df.join(F.broadcast(ranked), col, "left")


def rf_ranks(rf: DataFrame) -> DataFrame:
    """R_rank (R ascending) and F_rank (F descending), dense, over all buyers."""
    ranked = dense_rank_of(dense_rank_of(rf, "R"), "F", descending=True)
    return ranked.select("user_id", "R", "R_rank", "F", "F_rank")


def add_rf_scores(buyers: DataFrame) -> DataFrame:
    """``buyers`` (with R and F) plus ranks and scores; other columns are kept."""
    ranked = dense_rank_of(dense_rank_of(buyers, "R"), "F", descending=True)
    scored = ranked.withColumns({"R_score": rank_to_score("R_rank"), "F_score": rank_to_score("F_rank")})
    return scored.withColumn("score", (F.col("R_score") + F.col("F_score")).cast("int"))


def rf_scores(rf: DataFrame) -> DataFrame:
    """The score table: ranks 1 to 5 score 5 to 1, others 0; score is their sum."""
    return add_rf_scores(rf).select("user_id", *SCORE_COLUMNS)


def user_summary(cleaned: DataFrame, cmap_side: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per user of the cleaned log, in one aggregation: the four counters over all
    rows, and R and F over the buys whose category is known (null for users
    without such a buy).

    The log is left-joined to the category map (broadcast when the caller
    measured it small), so the counters still see rows of unknown categories
    while R and F see only enriched buys; counters and scores then come from the
    same per-user rows, and no join of two per-user tables is needed.
    """
    joined = cleaned.join(cmap_side.select("category_id", "category_desc"), "category_id", "left")
    return _with_rf(joined.groupBy("user_id").agg(*_summary_sums()), ["user_id"], window)


def summaries(cleaned: DataFrame, cmap_side: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """``user_summary`` (``scope`` user) and the counters per known category name (``scope``
    category) together, so that the log is cleaned and read once for both."""
    joined = cleaned.join(cmap_side.select("category_id", "category_desc"), "category_id", "left").withColumn(
        "_known", F.col("category_desc"))
    sums = joined.groupingSets([["user_id"], ["_known"]], "user_id", "_known").agg(
        F.when(F.grouping("user_id") == 0, F.lit("user")).otherwise(F.lit("category")).alias("scope"), *_summary_sums())
    rows = _with_rf(sums, ["scope", "user_id", F.col("_known").alias("category_desc")], window)
    return rows.where("scope = 'user' or category_desc is not null")


def _summary_sums() -> list[Column]:
    known_buy = is_behavior("buy") & F.col("category_desc").isNotNull()
    return [*behavior_counts(), F.count_if(known_buy).alias("_f"),
            F.max(F.when(known_buy, F.col("behavior_timestamp"))).alias("_last")]


def _with_rf(sums: DataFrame, keys: list, window: BehaviorWindow) -> DataFrame:
    is_buyer = F.col("_f") > 0
    r = days_since(epoch_day("_last"), window.as_of).cast("int")
    return sums.select(*keys, *COUNTERS, F.when(is_buyer, r).alias("R"), F.when(is_buyer, F.col("_f")).alias("F"))


def profile_from_summary(summary: DataFrame, how: str = "inner") -> DataFrame:
    """The user profile from ``user_summary``: buyers with their counters and
    scores; with ``how='left'`` also every other user, with null scores. Ranks
    are over buyers only."""
    buyers = add_rf_scores(summary.where(F.col("F").isNotNull())).select("user_id", *COUNTERS, *SCORE_COLUMNS)
    if how == "inner":
        return buyers
    others = summary.where(F.col("F").isNull()).select(
        "user_id", *COUNTERS, *[F.lit(None).cast(SCORE_TYPES[c]).alias(c) for c in SCORE_COLUMNS])
    return buyers.unionByName(others)


def _ahead_counts(rf: DataFrame, col: str, descending: bool, name: str) -> DataFrame:
    """For each row, how many rows have a strictly better ``col`` value.

    A histogram of the values (one row per distinct R or F, bounded as for the
    ranks), a running sum over it in one small window, and a broadcast join
    back; the per-buyer frame is never sorted globally.
    """
    hist = rf.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = hist.select(col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(name))
    return rf.join(F.broadcast(ahead), col, "left")


def rf_quintile_scores(rf: DataFrame) -> DataFrame:
    """Scores by fifths of the buyer population: 5 - floor(5 * ahead / N).

    Ties share a score because equal values have equal ``ahead`` counts. N is a
    scalar subquery, used as a constant.
    """
    n = rf.agg(F.count(F.lit(1))).scalar()
    with_r = _ahead_counts(rf, "R", False, "_ahead_r")
    with_f = _ahead_counts(with_r, "F", True, "_ahead_f")
    scored = with_f.select("user_id", "R", quintile_score("_ahead_r", n).alias("R_score"),
                           "F", quintile_score("_ahead_f", n).alias("F_score"))
    return scored.withColumn("score", (F.col("R_score") + F.col("F_score")).cast("int"))


def rf_segment_counts(scores: DataFrame) -> DataFrame:
    return scores.groupBy("R_score", "F_score").agg(F.count(F.lit(1)).alias("users"))


def user_profile(user_counts: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Counters joined with scores by user; ``inner`` keeps buyers only, ``left``
    keeps every user with null scores for non-buyers. Both sides are keyed by
    user, so the shuffle join is one-to-one and adaptive execution sizes it."""
    joined = user_counts.join(scores, "user_id", how)
    return joined.select("user_id", *COUNTERS, *SCORE_COLUMNS)
