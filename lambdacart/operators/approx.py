"""Approximate metrics: cheap over the full log, with known error bounds.

Distinct users use HyperLogLog sketches at under 1% standard error, which are
practically exact for small groups; quantiles use Spark's mergeable quantile summaries at 0.01% rank error.
Heavy hitters use Misra-Gries summaries: each task reduces its exact counts to
at most k counters, so the shuffle carries k rows per task whatever the number
of distinct items.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from lambdacart.functions.behavior import is_behavior
from lambdacart.operators.metrics import with_day

# The per-task summary functions below travel to Python workers by value, so the
# workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each distinct-user sketch has two to this power registers, of under a byte each.
UV_SKETCH_BITS = 14

# Accuracy parameter of percentile_approx: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", UV_SKETCH_BITS)).cast("double")


def approx_daily_uv(cleaned: DataFrame) -> DataFrame:
    return with_day(cleaned).groupBy("day").agg(_distinct_users().alias("uv_estimate"))


def approx_category_uv(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("category_desc").agg(_distinct_users().alias("users_estimate"))


def daily_traffic(cleaned: DataFrame) -> DataFrame:
    """(day, pv, users) for each day with rows: its page views and a mergeable sketch of its users."""
    return with_day(cleaned).groupBy("day").agg(
        F.count_if(is_behavior("pv")).alias("pv"), F.hll_sketch_agg("user_id", UV_SKETCH_BITS).alias("users"))


def range_pv_uv(ranges: DataFrame, traffic: DataFrame) -> DataFrame:
    """Page views and approximate distinct users of each range (first_day, last_day), both days
    included, from ``daily_traffic`` alone.

    A user active on several days of a range counts once. A range without activity has zeros;
    so has one with a null or that ends before it starts. Repeated ranges give one row.
    """
    known = F.col("first_day") <= F.col("last_day")
    days = F.explode_outer(F.when(known, F.sequence("first_day", "last_day"))).alias("day")
    return (ranges.select("first_day", "last_day").distinct().select("first_day", "last_day", days).join(traffic, "day", "left")
            .groupBy("first_day", "last_day")
            .agg(F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("pv"),
                 F.hll_union_agg("users").alias("users"))
            .select("first_day", "last_day", "pv",
                    F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("double").alias("uv_estimate")))


def approx_frequency_quantiles(rf: DataFrame, quantiles=(0.5, 0.9, 0.99),
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    qs = [float(q) for q in quantiles]
    values = rf.agg(F.percentile_approx("F", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"))


_SUMMARY = T.StructType([T.StructField("item_id", T.StringType()),
                         T.StructField("count", T.LongType()),
                         T.StructField("rows", T.LongType())])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            c = batch["item_id"].value_counts(dropna=False)
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        if counts is not None and len(counts) > k:
            counts = _reduce(counts, k)
        out = pd.DataFrame({"item_id": [] if counts is None else counts.index.astype(object),
                            "count": [] if counts is None else counts.to_numpy(dtype=np.int64),
                            "rows": 0})
        marker = pd.DataFrame({"item_id": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, marker], ignore_index=True).astype({"count": "int64", "rows": "int64"})
    return summarize


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all and
    drop those left at zero or below. Undercounts each item by at most
    (rows seen) / (k + 1), and merged summaries keep the sum of such bounds."""
    if len(counts) <= k:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def approx_top_items(cleaned: DataFrame, report_share: float = 0.001,
                     reject_share: float = 0.0005) -> DataFrame:
    """Items with at least ``report_share`` of all buys, with estimated buys.

    With k = ceil(4 / reject_share) counters per task the estimate undercounts by
    at most B / (k + 1) < reject_share * B / 4 over all tasks together (B is the
    number of buys). Reporting items whose estimate reaches the midpoint of the
    two shares therefore reports every item at or above ``report_share`` and none
    below ``reject_share``.
    """
    k = int(np.ceil(4.0 / reject_share))
    buys = cleaned.where(is_behavior("buy")).select("item_id")
    summaries = buys.mapInPandas(_misra_gries(k), _SUMMARY)
    merged = summaries.groupBy("item_id").agg(F.sum("count").alias("buys_estimate"),
                                              F.sum("rows").alias("rows"))
    total = merged.agg(F.sum("rows")).scalar()
    threshold = F.lit((report_share + reject_share) / 2.0) * total
    return (merged.where(F.col("item_id").isNotNull() & (F.col("buys_estimate") >= threshold))
            .select("item_id", F.col("buys_estimate").cast("bigint").alias("buys_estimate")))
