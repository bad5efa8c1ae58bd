"""The speed layer: apply every valid live event exactly once.

Each micro-batch (``foreachBatch``) lands its new messages in the archive, parses
and resolves them against the batch category map, and writes the counter
increments of the applied events as that batch's delta. Landing is an anti-join
against the messages already archived by earlier batches, read only from the
archive folders of the batch's (partition, offset bucket) pairs and filtered to
its offset range, so a replayed offset never counts twice and the check reads
only the files that can hold those offsets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lambdacart.config import DEFAULT_TRIGGER_INTERVAL
from lambdacart.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from lambdacart.operators.live import (
    APPLIED, MESSAGE_KEY, NO_CATEGORY, REJECTED, dedupe_messages, event_deltas, event_status,
    live_hourly_counts, parse_events, resolve_category,
)
from lambdacart.operators.live import sum_deltas
from lambdacart.schemas import LIVE_MESSAGE
from lambdacart.streaming.store import (
    LiveStore, finished_deltas, last_finished_batch, latest_snapshot, live_hourly_totals,
)
from lambdacart.sources.tables import read_if_present

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = ("topic_partition", "msg_offset", "msg_time", "msg_key", "value")

# Offsets per archive bucket folder. A batch's duplicate check reads only the
# folders of the (partition, bucket) pairs its offsets fall in, so its cost does
# not grow with the age of the stream.
OFFSET_BUCKET = 1_000_000

# Archived messages with their folder partition columns.
ARCHIVE_SCHEMA = T.StructType(LIVE_MESSAGE.fields + [T.StructField("bucket", T.LongType()),
                                                     T.StructField("batch_id", T.LongType())])


def _bucket(offset: F.Column) -> F.Column:
    return F.floor(offset / F.lit(OFFSET_BUCKET)).cast("long")


def _offset_ranges(batch: DataFrame) -> list[tuple[int, int, int, int]]:
    """(partition, bucket, lowest offset, highest offset) of a batch's messages:
    a handful of rows per topic partition, whatever the batch size."""
    rows = (batch.where("msg_offset is not null").groupBy("topic_partition", _bucket(F.col("msg_offset")).alias("bucket"))
            .agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect())
    return [(r["topic_partition"], r["bucket"], r["lo"], r["hi"]) for r in rows]


def _archived_keys(spark: SparkSession, store: LiveStore, batch_id: int,
                   ranges: list[tuple[int, int, int, int]]) -> DataFrame | None:
    """Keys archived by batches before ``batch_id`` in the given offset ranges.

    Each (partition, bucket) folder is read on its own, with the offset range as a
    filter that Parquet statistics apply; folders that do not exist yet are
    skipped.
    """
    parts = []
    for p, bucket, lo, hi in ranges:
        path = f"{store.archive}/topic_partition={p}/bucket={bucket}"
        df = read_if_present(spark, path, ARCHIVE_SCHEMA, store.archive)
        if df is None:
            continue
        parts.append(df.where((F.col("batch_id") < batch_id) & F.col("msg_offset").between(lo, hi))
                     .select(*MESSAGE_KEY))
    if not parts:
        return None
    seen = parts[0]
    for part in parts[1:]:
        seen = seen.unionByName(part)
    return seen


def land_messages(batch: DataFrame, batch_id: int, store: LiveStore) -> DataFrame:
    """Archive the batch's messages that no earlier batch archived, under
    ``archive/topic_partition=P/bucket=K/batch_id=N``, and return them (cached;
    the caller unpersists).

    The write replaces only this batch's folders (dynamic partition overwrite),
    and the check ignores batch N's own earlier attempt, so replaying batch N
    gives the same result every time.
    """
    spark = batch.sparkSession
    unique = dedupe_messages(batch.select(*ARCHIVE_COLUMNS))
    ranges = _offset_ranges(unique)
    fresh = unique
    seen = _archived_keys(spark, store, batch_id, ranges) if ranges else None
    if seen is not None:
        fresh = unique.join(seen, list(MESSAGE_KEY), "left_anti")
    fresh = fresh.persist()
    (fresh.withColumn("bucket", _bucket(F.col("msg_offset"))).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .repartition("topic_partition", "bucket").sortWithinPartitions(*MESSAGE_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic_partition", "bucket", "batch_id").parquet(store.archive))
    return fresh


def process_batch(batch: DataFrame, batch_id: int, store: LiveStore, cmap_side: DataFrame) -> None:
    """One micro-batch: land, parse, resolve, then write deltas, rejects and the marker."""
    spark = batch.sparkSession
    # The batch is read by the offset-range check, the anti-join and the write.
    batch = batch.persist()
    landed = land_messages(batch, batch_id, store)
    outcomes = event_status(resolve_category(parse_events(landed), cmap_side)).persist()
    try:
        applied = outcomes.where(F.col("outcome") == APPLIED)
        event_deltas(applied.withColumn("day", F.to_date("msg_time")), "day").write.mode("overwrite").parquet(store.batch_path("deltas", batch_id))
        # Per-hour increments by broker time; no watermark, so a late message
        # still lands in its own hour.
        live_hourly_counts(applied).write.mode("overwrite").parquet(store.batch_path("hourly", batch_id))
        rejects = outcomes.where(F.col("outcome").isin(REJECTED, NO_CATEGORY)).select(
            *MESSAGE_KEY, "user_id", "category_id", F.col("outcome").alias("reason"), "message")
        rejects.write.mode("overwrite").parquet(store.batch_path("rejects", batch_id))
        counts = outcomes.groupBy("outcome").count().collect()
        log.info("batch %d: %s", batch_id, {r["outcome"]: r["count"] for r in counts})
        (spark.createDataFrame([(batch_id, sum(r["count"] for r in counts))], "batch_id long, messages long")
         .write.mode("overwrite").parquet(store.batch_path("finished", batch_id)))
    finally:
        outcomes.unpersist()
        landed.unpersist()
        batch.unpersist()


def run_speed_layer(messages: DataFrame, cmap: DataFrame, store: LiveStore, *,
                    trigger: dict | None = None,
                    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> StreamingQuery:
    """Start the speed layer over a streaming DataFrame of topic messages.

    ``cmap`` is the batch category map; it is measured once and broadcast when
    small enough, then reused by every micro-batch. The trigger defaults to a
    micro-batch every two seconds; ``{"availableNow": True}`` processes what is
    there and stops.
    """
    cmap_side = broadcast_if_small(cmap.persist(), max_broadcast_bytes, "category map")
    trigger = trigger or {"processingTime": DEFAULT_TRIGGER_INTERVAL}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, store, cmap_side)

    return (messages.writeStream
            .option("checkpointLocation", store.checkpoint)
            .foreachBatch(each_batch)
            .trigger(**trigger)
            .start())


def run_archive(messages: DataFrame, store: LiveStore, *, trigger: dict | None = None) -> StreamingQuery:
    """Land every raw message once in the append-only archive, nothing else."""
    trigger = trigger or {"processingTime": DEFAULT_TRIGGER_INTERVAL}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        landed = land_messages(batch, batch_id, store)
        n = landed.count()
        landed.unpersist()
        batch.unpersist()
        (batch.sparkSession.createDataFrame([(batch_id, n)], "batch_id long, messages long")
         .write.mode("overwrite").parquet(store.batch_path("finished", batch_id)))

    return (messages.writeStream
            .option("checkpointLocation", store.checkpoint)
            .foreachBatch(each_batch)
            .trigger(**trigger)
            .start())


def read_archive(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Archived messages of finished batches."""
    done = broadcast_if_small(spark.read.parquet(store.finished).select("batch_id").distinct(),
                              label="finished batches")
    arch = spark.read.schema(ARCHIVE_SCHEMA).parquet(store.archive)
    return arch.join(done, "batch_id", "left_semi").select(*ARCHIVE_COLUMNS)


def compact_deltas(spark: SparkSession, store: LiveStore) -> int | None:
    """Fold all finished batches into a new snapshot folder ``snapshots/through=N``.

    Totals do not change: readers take the newest snapshot plus deltas of later
    batches. Earlier snapshots and deltas stay in place. Returns N, or None when
    no batch has finished.
    """
    last = last_finished_batch(spark, store)
    if last is None:
        return None
    snap, through = latest_snapshot(spark, store)
    if through >= last:
        return through
    later = finished_deltas(spark, store, after=through, through=last)
    parts = later if snap is None else snap.unionByName(later)
    (sum_deltas(parts, "day").repartitionByRange("scope", "key").sortWithinPartitions("scope", "key")
     .write.mode("overwrite").parquet(f"{store.snapshots}/through={last}"))
    live_hourly_totals(spark, store, last).write.mode("overwrite").parquet(store.hourly_snapshot_path(last))
    (spark.createDataFrame([(last,)], "covers long").write.mode("overwrite")
     .parquet(f"{store.snapshots}/_done/through={last}"))
    return last
