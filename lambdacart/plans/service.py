"""The serving tables as lookups see them, and how finished live days move into them.

Each version of the tables is a folder of its own, with a one-row marker that is written last:

* ``v=N/users/`` - counters of every user, and scores and last buy of buyers, sorted by user.
* ``v=N/categories/`` - counters per category name, sorted by name.
* ``_versions/v=N/`` - the day recency is measured to, and the names of the hand-overs: the
  live increments that these tables already contain.

A lookup adds the live store's increments, less those that the version's hand-overs name. The
marker makes both sides change in the same moment, so an event counts in the batch tables or as
live, and never in both. A hand-over whose version was never completed has no effect.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart.functions.epoch import days_since
from lambdacart.operators import scoring, serving
from lambdacart.operators.live import scope_rows
from lambdacart.plans.context import Context
from lambdacart.schemas import COUNTERS, SCORE_COLUMNS
from lambdacart.sources.tables import read_if_present
from lambdacart.streaming.store import LiveStore, live_by_day, live_totals

_MARKER = "version long, as_of date, handed_over array<string>"
# So many different keys, at most, are looked up by filters that skip files and row groups.
FEW_KEYS = 1000


@dataclass(frozen=True)
class Published:
    """One version of the serving tables."""

    version: int
    as_of: dt.date
    handed_over: tuple[str, ...]
    users: DataFrame
    categories: DataFrame

    @property
    def buyers(self) -> DataFrame:
        """The user profile: counters and scores of everyone who bought."""
        return self.users.where("F is not null").select("user_id", *COUNTERS, *SCORE_COLUMNS)


def latest(spark: SparkSession, root: str) -> Published | None:
    """The newest complete version under ``root``."""
    markers = read_if_present(spark, f"{root}/_versions", _MARKER)
    last = None if markers is None else markers.orderBy(F.desc("version")).first()
    if last is None:
        return None
    folder = f"{root}/v={last.version}"
    return Published(last.version, last.as_of, tuple(last.handed_over), spark.read.parquet(f"{folder}/users"),
                     spark.read.parquet(f"{folder}/categories"))


def _publish(spark: SparkSession, root: str, users: DataFrame, categories: DataFrame, as_of: dt.date,
             handed_over: Sequence[str], previous: Published | None) -> Published:
    """Write the next version: ``users`` (user_id, counters, F, last_buy) with scores over all of
    their buyers. Keys that only ``previous`` has stay as they were."""
    recent = users.withColumn("R", days_since("last_buy", as_of).cast("int"))
    scored = scoring.profile_from_summary(recent, "left").withColumn("last_buy", F.date_sub(F.lit(as_of), F.col("R")))
    version = previous.version + 1 if previous else 1
    for name, key, rows in (("users", "user_id", scored), ("categories", "category_desc", categories)):
        merged = serving.publish_keyed(rows, key, getattr(previous, name) if previous else None)
        merged.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(f"{root}/v={version}/{name}")
    spark.createDataFrame([(version, as_of, list(handed_over))], _MARKER).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/_versions/v={version}")
    return latest(spark, root)


def _take_days(spark: SparkSession, live: LiveStore, until: dt.date, handed_over: Sequence[str]) -> tuple[str, DataFrame]:
    """A new hand-over of everything live before the day ``until``: its name and its increments."""
    name = uuid.uuid4().hex
    rows = live_by_day(spark, live, handed_over).where(F.col("day") < F.lit(until))
    rows.withColumns({c: -F.col(c) for c in COUNTERS}).write.parquet(live.handover_path(name))
    taken = spark.read.schema(rows.schema).parquet(live.handover_path(name))
    return name, taken.withColumns({c: -F.col(c) for c in COUNTERS})


def publish_batch(ctx: Context, root: str, live: LiveStore | None = None,
                  live_days_until: dt.date | None = None) -> Published:
    """Publish the tables built from the log, by key over the newest version.

    Live increments all count on top of them again, also those that an earlier version had
    absorbed. Where the log already holds live days, name the first day that it lacks as
    ``live_days_until``; increments of earlier days then no longer count as live.
    """
    spark, as_of = ctx.spark, ctx.window.as_of
    users = ctx.user_summary.select("user_id", *COUNTERS, "F", F.date_sub(F.lit(as_of), F.col("R")).alias("last_buy"))
    handed_over = [_take_days(spark, live, live_days_until, ())[0]] if live and live_days_until else []
    return _publish(spark, root, users, ctx.category_summary, as_of, handed_over, latest(spark, root))


def absorb_days(spark: SparkSession, root: str, live: LiveStore, until: dt.date) -> Published:
    """Add the live increments of all days before ``until`` to the published tables, and count
    them as live no longer. Scores are worked out anew, with recency measured to ``until``.

    Running it again adds nothing, except for messages of those days that came in since.
    """
    current = latest(spark, root)
    if current is None:
        raise ValueError(f"no serving tables were published under {root}")
    name, taken = _take_days(spark, live, until, current.handed_over)
    day = (taken.where("scope = 'user'").groupBy(F.col("key").alias("user_id"))
           .agg(*(F.sum(c).alias(f"_{c}") for c in COUNTERS), F.max(F.when(F.col("buy") > 0, F.col("day"))).alias("_day")))
    added = {c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in COUNTERS}
    buys = F.coalesce(F.col("F"), F.lit(0)) + F.coalesce(F.col("_buy"), F.lit(0))
    users = current.users.join(day, "user_id", "full").select(
        "user_id", *(v.cast("bigint").alias(c) for c, v in added.items()), F.when(buys > 0, buys).cast("bigint").alias("F"),
        F.greatest("last_buy", "_day").alias("last_buy"))
    categories = serving.merge_serving_view(current.categories, scope_rows(taken, "category", "category_desc"),
                                            "category_desc")
    return _publish(spark, root, users, categories, max(until, current.as_of), [*current.handed_over, name], current)


def _asked_for(table: DataFrame, key: str, routed: DataFrame, route: str) -> DataFrame:
    """The rows of ``table`` that requests of one route can hit. Few keys become a filter, for
    which files and row groups without them are skipped."""
    keys = [r[0] for r in routed.where(F.col("route") == route).select("lookup_key").distinct().limit(FEW_KEYS + 1).collect()]
    return table if len(keys) > FEW_KEYS else table.where(F.col(key).isin(keys))


def answer_requests(spark: SparkSession, root: str, live: LiveStore, requests: DataFrame) -> DataFrame:
    """One answer per request, from the published tables and what is live on top of them; the
    log is not read."""
    current, routed = latest(spark, root), serving.route_requests(requests)
    totals = live_totals(spark, live, current.handed_over)
    views = [serving.merge_serving_view(_asked_for(table, key, routed, route),
                                        _asked_for(scope_rows(totals, route, key), key, routed, route), key)
             for route, key, table in (("category", "category_desc", current.categories), ("user", "user_id", current.buyers))]
    return serving.answer_search_requests(requests, *views)
