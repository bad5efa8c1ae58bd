"""Live messages: parsing, outcomes and the counter increments they carry.

These operators take batch or streaming DataFrames alike, so the speed layer and
the batch checks share one definition of an applied event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.functions.behavior import flag_counts
from lambdacart.functions.messages import FLAG_FIELDS, ID_FIELDS, parse_message
from lambdacart.schemas import COUNTERS

MESSAGE_KEY = ("topic_partition", "msg_offset")

OK = "ok"
REJECT = "reject"

APPLIED = "applied"
NO_CATEGORY = "no_category"
NO_FLAGS = "no_flags"
REJECTED = "rejected"


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): a replayed message is one message.

    Messages without an offset, such as lines of a text file, are all kept.
    """
    line = F.when(F.col("msg_offset").isNull(), F.monotonically_increasing_id())
    return messages.withColumn("_line", line).dropDuplicates([*MESSAGE_KEY, "_line"]).drop("_line")


def parse_events(messages: DataFrame) -> DataFrame:
    """Each message with its record fields and status ok or reject."""
    p = parse_message("value")
    parsed = messages.withColumn("_p", p)
    return parsed.select(
        *MESSAGE_KEY, "msg_time",
        *[F.col(f"_p.{c}").alias(c) for c in ID_FIELDS + FLAG_FIELDS],
        F.when(F.col("_p.ok"), F.lit(OK)).otherwise(F.lit(REJECT)).alias("status"))


def resolve_category(parsed: DataFrame, cmap_side: DataFrame) -> DataFrame:
    """Left join to the category map (already broadcast or not by the caller):
    ``category_desc`` is null for an unknown code or a rejected message."""
    return parsed.join(cmap_side, "category_id", "left")


def event_status(resolved: DataFrame) -> DataFrame:
    """rejected, no_category, no_flags or applied, and the status line of each."""
    any_flag = F.lit(False)
    for f in FLAG_FIELDS:
        any_flag = any_flag | F.col(f)
    status = (F.when(F.col("status") == REJECT, F.lit(REJECTED))
              .when(F.col("category_desc").isNull(), F.lit(NO_CATEGORY))
              .when(~any_flag, F.lit(NO_FLAGS))
              .otherwise(F.lit(APPLIED)))
    message = (F.when(status == APPLIED,
                      F.concat(F.lit("finished increment for"), F.col("category_id"), F.lit(" "),
                               F.col("user_id")))
               .when(status == NO_CATEGORY, F.concat(F.lit("No category for id"), F.col("category_id"))))
    return resolved.withColumn("outcome", status).withColumn("message", message)


def applied_events(resolved: DataFrame) -> DataFrame:
    return event_status(resolved).where(F.col("outcome") == APPLIED)


def event_deltas(applied: DataFrame, *by: str) -> DataFrame:
    """Increments per (scope, key) and the columns ``by``: each true flag adds one to its counter, for the
    event's category name and for its user. Each event becomes two scoped rows
    and one aggregation sums them, combining map-side before its shuffle."""
    scoped = F.explode(F.array(
        F.struct(F.lit("category").alias("scope"), F.col("category_desc").alias("key")),
        F.struct(F.lit("user").alias("scope"), F.col("user_id").alias("key"))))
    rows = applied.select(scoped.alias("_s"), *by, *FLAG_FIELDS)
    return rows.groupBy(F.col("_s.scope").alias("scope"), F.col("_s.key").alias("key"), *by).agg(
        *flag_counts())


def sum_deltas(deltas: DataFrame, *by: str) -> DataFrame:
    """Totals per (scope, key) and the columns ``by`` over any number of delta rows."""
    return deltas.groupBy("scope", "key", *by).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def live_hourly_counts(applied: DataFrame) -> DataFrame:
    """Applied events per UTC hour of broker time; a late message counts in its own hour."""
    hour = F.date_trunc("hour", F.col("msg_time")).alias("window_start")
    return applied.groupBy(hour).agg(*flag_counts())


def live_distinct_users(applied: DataFrame) -> DataFrame:
    return applied.groupBy("category_desc").agg(F.count_distinct("user_id").alias("users"))


def scope_rows(totals: DataFrame, scope: str, key: str) -> DataFrame:
    return totals.where(F.col("scope") == scope).select(F.col("key").alias(key), *COUNTERS)
