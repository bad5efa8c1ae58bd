"""Folders of one speed-layer deployment and how readers combine them.

Layout under one root:

* ``checkpoint/`` - Spark's streaming checkpoint (offsets and commits).
* ``archive/topic_partition=P/bucket=K/batch_id=N/`` - every message landed once,
  K being the offset divided by a million.
* ``deltas/batch_id=N/`` - counter increments per (scope, key) and UTC day of broker time of batch N.
* ``rejects/batch_id=N/`` - rejected and unknown-category messages with a reason.
* ``hourly/batch_id=N/`` - applied increments per hour of broker time in batch N.
* ``finished/batch_id=N/`` - a marker written after batch N's outputs.
* ``snapshots/through=N/`` - live totals per day of batches 0..N, written by compaction.
* ``hourly_snapshots/through=N/`` - likewise the totals per hour.
* ``handovers/NAME/`` - increments that a version of the batch tables took over, with their sign turned.

Every per-batch folder is rewritten whole when Spark replays a batch after a
failure, so replays never double count. One root belongs to one checkpoint: a new
checkpoint restarts batch ids at 0, so it needs a new root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lambdacart.operators.live import sum_deltas
from lambdacart.schemas import COUNTERS
from lambdacart.sources.tables import read_if_present

DELTA_SCHEMA = T.StructType(
    [T.StructField("scope", T.StringType()), T.StructField("key", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS])


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType())]
                             + [T.StructField(c, T.LongType()) for c in COUNTERS])


@dataclass(frozen=True)
class LiveStore:
    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self._p("checkpoint")

    @property
    def archive(self) -> str:
        return self._p("archive")

    @property
    def deltas(self) -> str:
        return self._p("deltas")

    @property
    def rejects(self) -> str:
        return self._p("rejects")

    @property
    def finished(self) -> str:
        return self._p("finished")

    @property
    def snapshots(self) -> str:
        return self._p("snapshots")

    def hourly_snapshot_path(self, through: int) -> str:
        return self._p(f"hourly_snapshots/through={through}")

    def handover_path(self, name: str) -> str:
        return self._p(f"handovers/{name}")

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self._p(table)}/batch_id={batch_id}"


def finished_batches(spark: SparkSession, store: LiveStore) -> DataFrame | None:
    return read_if_present(spark, store.finished, "batch_id long, messages long")


def last_finished_batch(spark: SparkSession, store: LiveStore) -> int | None:
    done = finished_batches(spark, store)
    if done is None:
        return None
    last = done.agg(F.max("batch_id")).first()[0]
    return None if last is None else int(last)


def latest_snapshot(spark: SparkSession, store: LiveStore) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last batch id it covers (-1 if none).

    Found from the one-row markers under ``snapshots/_done``, written after each
    snapshot is complete, so a half-written snapshot is never read.
    """
    done = read_if_present(spark, f"{store.snapshots}/_done", "covers long, through long")
    through = None if done is None else done.agg(F.max("through")).first()[0]
    if through is None:
        return None, -1
    through = int(through)
    return spark.read.parquet(f"{store.snapshots}/through={through}"), through


def finished_deltas(spark: SparkSession, store: LiveStore, after: int = -1,
                    through: int | None = None) -> DataFrame:
    """Delta rows of finished batches with ``after < batch_id <= through``."""
    return _finished_rows(spark, store, "deltas", DELTA_SCHEMA, after, through)


def _finished_rows(spark: SparkSession, store: LiveStore, table: str, schema: T.StructType, after: int,
                   through: int | None) -> DataFrame:
    done = finished_batches(spark, store)
    if done is None:
        return spark.createDataFrame([], schema)
    in_range = F.col("batch_id") > after
    if through is not None:
        in_range = in_range & (F.col("batch_id") <= through)
    # Batch ids since the last compaction, a bounded list; their folders are named
    # explicitly, so older folders are never listed.
    ids = sorted(r["batch_id"] for r in done.where(in_range).select("batch_id").distinct().collect())
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[store.batch_path(table, i) for i in ids])


def live_hourly_totals(spark: SparkSession, store: LiveStore, through: int | None = None) -> DataFrame:
    """Applied increments per broker-time hour over all finished batches, or those up to
    ``through``: the latest hourly snapshot plus later batches."""
    _, covered = latest_snapshot(spark, store)
    snap = read_if_present(spark, store.hourly_snapshot_path(covered), HOURLY_SCHEMA) if covered >= 0 else None
    rows = _finished_rows(spark, store, "hourly", HOURLY_SCHEMA, -1 if snap is None else covered, through)
    if snap is not None:
        rows = snap.unionByName(rows)
    return rows.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def live_by_day(spark: SparkSession, store: LiveStore, handed_over: Sequence[str] = ()) -> DataFrame:
    """Live totals per (scope, key, day): the latest snapshot plus later finished batches,
    without what the hand-overs named in ``handed_over`` took into the batch tables."""
    snap, through = latest_snapshot(spark, store)
    parts = finished_deltas(spark, store, after=through)
    if snap is not None:
        parts = snap.select(*DELTA_SCHEMA.names).unionByName(parts)
    if handed_over:
        parts = parts.unionByName(spark.read.schema(DELTA_SCHEMA).parquet(*map(store.handover_path, handed_over)))
    return sum_deltas(parts, "day").where(" or ".join(f"{c} != 0" for c in COUNTERS))


def live_totals(spark: SparkSession, store: LiveStore, handed_over: Sequence[str] = ()) -> DataFrame:
    """Live totals per (scope, key), see ``live_by_day``."""
    return sum_deltas(live_by_day(spark, store, handed_over))
