"""Cleaning the raw behaviour log.

A raw row is kept when its four text fields are given, its epoch text is a 64-bit
integer and it falls inside the window; rows equal in the four texts and the
epoch value are one row. Every rejected row gets the first reason that fits, so
the audit tables account for every raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW, BehaviorWindow
from lambdacart.functions.epoch import epoch_day, epoch_to_text, parse_epoch
from lambdacart.operators.joins import explode_range

TEXT_FIELDS = ("user_id", "item_id", "category_id", "behavior_type")
CLEAN_KEY = TEXT_FIELDS + ("behavior_timestamp",)
CLEAN_COLUMNS = CLEAN_KEY + ("behavior_date",)

# Reasons, in the order they are tested.
INCOMPLETE = "incomplete"
BAD_TIMESTAMP = "bad_timestamp"
OUT_OF_WINDOW = "out_of_window"
DUPLICATE = "duplicate"
KEPT = "kept"
REASONS = (KEPT, INCOMPLETE, BAD_TIMESTAMP, OUT_OF_WINDOW, DUPLICATE)
INVALID_REASONS = (INCOMPLETE, BAD_TIMESTAMP, OUT_OF_WINDOW)

# Shares that a user's rows are dealt to, so that no task gets all rows of a very busy one.
USER_SHARES = 8


def is_complete() -> F.Column:
    """All four text fields non-null and non-empty; blanks count as text."""
    cond = F.lit(True)
    for name in TEXT_FIELDS:
        cond = cond & F.coalesce(F.length(name) > 0, F.lit(False))
    return cond


def drop_incomplete(raw: DataFrame) -> DataFrame:
    return raw.where(is_complete())


def with_epoch(raw: DataFrame) -> DataFrame:
    """Adds ``epoch`` (bigint or null) parsed from ``behavior_timestamp``."""
    return raw.withColumn("epoch", parse_epoch("behavior_timestamp"))


def classify(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Raw rows plus ``epoch`` and ``reason``: null for a valid row, else the first
    of incomplete, bad_timestamp, out_of_window that applies."""
    epoch = F.col("epoch")
    reason = (F.when(~is_complete(), F.lit(INCOMPLETE))
              .when(epoch.isNull(), F.lit(BAD_TIMESTAMP))
              .when(~epoch.between(window.start_epoch, window.end_epoch), F.lit(OUT_OF_WINDOW)))
    return with_epoch(raw).withColumn("reason", reason)


def valid_rows(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Complete, parseable, in-window rows with the epoch as ``behavior_timestamp``;
    repeats not yet removed. The window test is on the integer epoch, so it runs
    before the de-duplication shuffle."""
    epoch = F.col("epoch")
    return (with_epoch(raw)
            .where(is_complete() & epoch.between(window.start_epoch, window.end_epoch))
            .select(*TEXT_FIELDS, epoch.alias("behavior_timestamp")))


def filter_date_range(df: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW,
                      epoch_col: str = "behavior_timestamp") -> DataFrame:
    """Rows whose UTC day lies in the window, both end days whole; a test on the
    integer epoch, so Parquet statistics can skip files outside the window."""
    return df.where(F.col(epoch_col).between(window.start_epoch, window.end_epoch))


def filter_behavior(df: DataFrame, kind: str = "buy") -> DataFrame:
    """Rows of exactly one behaviour type (case and blanks matter)."""
    return df.where(F.col("behavior_type") == F.lit(kind))


def deal_by_user(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt to tasks so that rows equal in ``keys`` meet, and a user's rows are in
    ``USER_SHARES`` tasks at most; ``_share`` tells which. Grouping by user, ``_share`` and
    ``keys`` then moves no row again, and sums per user have few rows left to move."""
    share = F.pmod(F.xxhash64(*keys), F.lit(USER_SHARES)).cast("int")
    return df.withColumn("_share", share).repartition("user_id", "_share")


def dedupe_behavior(df: DataFrame, by_user: bool = False) -> DataFrame:
    """One row per distinct (user, item, category, behaviour, epoch)."""
    if not by_user:
        return df.dropDuplicates(list(CLEAN_KEY))
    return deal_by_user(df, *CLEAN_KEY).dropDuplicates([*CLEAN_KEY, "_share"]).drop("_share")


def add_behavior_date(df: DataFrame) -> DataFrame:
    return df.withColumn("behavior_date", epoch_to_text("behavior_timestamp"))


def clean_behavior(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW, by_user: bool = False) -> DataFrame:
    """The cleaned log: one row per distinct valid row, with its readable time.

    De-duplication is one hash aggregation over the five key columns; it combines
    adjacent repeats map-side and spreads heavy users over many reducers, since
    the key includes item and second. For sums per user, ``by_user`` keeps a user's
    rows in few tasks instead, so that they need not move again.
    """
    return add_behavior_date(dedupe_behavior(valid_rows(raw, window), by_user))


def grouped_classification(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per group of equal raw rows with their ``copies`` and ``reason``
    (``kept`` for a valid row).

    Valid rows group on the four texts and the epoch value (so ``007`` and ``7``
    are one row) and carry the cleaned log's ``behavior_timestamp``,
    ``behavior_date`` and ``day``; rejected rows group on their raw text
    (``raw_ts``), so that they can be shown exactly as read. This single shuffle
    feeds the cleaned log, the quality report and the quarantine.
    """
    c = classify(raw, window)
    raw_ts = F.when(F.col("reason").isNotNull(), F.col("behavior_timestamp"))
    epoch = F.when(F.col("reason").isNull(), F.col("epoch"))
    keys = ("reason", *TEXT_FIELDS, "behavior_timestamp", "raw_ts")
    rows = c.select(*TEXT_FIELDS, F.coalesce(F.col("reason"), F.lit(KEPT)).alias("reason"),
                    epoch.alias("behavior_timestamp"), raw_ts.alias("raw_ts"))
    groups = deal_by_user(rows, *keys).groupBy(*keys, "_share").agg(F.count(F.lit(1)).alias("copies")).drop("_share")
    return add_behavior_date(groups).withColumn("day", epoch_day("behavior_timestamp"))


def cleaned_from_groups(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("reason") == KEPT).select(*CLEAN_COLUMNS)


def quality_from_groups(groups: DataFrame) -> DataFrame:
    """Rows per reason, all five reasons present; they add up to the raw row count."""
    valid = F.col("reason") == KEPT
    counts = groups.agg(
        F.count_if(valid).alias(KEPT),
        F.sum(F.when(valid, F.col("copies") - 1).otherwise(0)).alias(DUPLICATE),
        *[F.sum(F.when(F.col("reason") == r, F.col("copies")).otherwise(0)).alias(r)
          for r in INVALID_REASONS],
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    return counts.selectExpr(f"stack({len(REASONS)}, {stacked}) as (reason, rows)").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def quarantine_from_groups(groups: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every rejected raw row as read, repeats restored, with its reason.

    Groups are expanded back to one row per copy in bounded chunks, so a row
    repeated billions of times is spread over many tasks.
    """
    bad = groups.where(F.col("reason") != KEPT)
    return (explode_range(bad, "copies", "_copy", partitions)
            .select(*TEXT_FIELDS, F.col("raw_ts").alias("behavior_timestamp"), "reason"))


def quality_report(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    return quality_from_groups(grouped_classification(raw, window))


def quarantine(raw: DataFrame, window: BehaviorWindow = DEFAULT_WINDOW) -> DataFrame:
    """Rejected rows need no de-duplication, so this is a filter over the raw read."""
    c = classify(raw, window).where(F.col("reason").isin(*INVALID_REASONS))
    return c.select(*TEXT_FIELDS, "behavior_timestamp", "reason")


def distinct_days(raw: DataFrame) -> DataFrame:
    """UTC days of complete, parseable rows before the window filter, ascending."""
    day = epoch_day("epoch")
    return (with_epoch(raw).where(is_complete() & F.col("epoch").isNotNull())
            .select(day.alias("day")).where(F.col("day").isNotNull())
            .distinct().orderBy("day"))


def distinct_behavior_types(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("behavior_type").distinct()
