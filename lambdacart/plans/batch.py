"""The batch layer as one job: raw files to warehouse and serving tables.

Ingest reads the raw log once: a single shuffle groups equal rows, and that
grouped table (written once, which also cuts the lineage) yields the cleaned
log, the quality report and the quarantine. Every later table is built from the
written cleaned log, never from the raw files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart.operators import category as cat_ops
from lambdacart.operators import cleaning, metrics, scoring
from lambdacart.operators.joins import broadcast_if_small
from lambdacart.operators.serving import publish_keyed
from lambdacart.operators.topk import order_by_buys
from lambdacart.functions.epoch import epoch_day
from lambdacart.plans.context import Context
from lambdacart.schemas import COUNTERS
from lambdacart.sources.catalog import name_table
from lambdacart.sources.tables import Warehouse, read_if_present

# Tables of the batch refresh, in job order.
REFRESH_TABLES = (
    "user_behavior", "category", "category_id_desc", "category_behavior",
    "category_behavior_sum", "user_behavior_count", "user_score_merge",
    "user_behavior_count_score",
)

# Columns of the log that seldom repeat a value within a file.
VARIED_COLUMNS = ("item_id", "behavior_timestamp", "behavior_date")


def run_ingest(ctx: Context, wh: Warehouse) -> dict[str, DataFrame]:
    """Clean the raw log into ``user_behavior``, with ``ingest_quality`` and
    ``user_behavior_quarantine`` from the same read.

    The grouped rows are written once, partitioned by reason and UTC day; the
    cleaned log is that table's ``reason=kept`` part (so date filters prune whole
    day folders), and the report and quarantine read the same table.
    """
    raw = ctx.raw_behavior
    raw.createOrReplaceTempView("user_behavior_raw")
    groups = wh.write_table(cleaning.grouped_classification(raw, ctx.window), "user_behavior_groups",
                            partition_by=["reason", "day"], varied=VARIED_COLUMNS)
    # A filter on the partition column: only the reason=kept folders are listed.
    cleaned = cleaning.cleaned_from_groups(groups)
    cleaned.createOrReplaceTempView("user_behavior")
    quality = wh.write_table(cleaning.quality_from_groups(groups), "ingest_quality")
    quarantine = wh.write_table(cleaning.quarantine_from_groups(groups), "user_behavior_quarantine")
    wh.drop_table("user_behavior_raw")
    return {"user_behavior": cleaned, "ingest_quality": quality, "user_behavior_quarantine": quarantine}


def latest_version(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """Newest ``root/v=N`` snapshot and N, or (None, 0) when there is none.

    N comes from the one-row markers under ``root/_versions``, written after each
    snapshot is complete, so finding it never scans snapshot data.
    """
    versions = read_if_present(spark, f"{root}/_versions", "version long")
    v = None if versions is None else versions.agg(F.max("version")).first()[0]
    if v is None:
        return None, 0
    return spark.read.parquet(f"{root}/v={int(v)}"), int(v)


def publish_snapshot(spark: SparkSession, new: DataFrame, key: str, root: str,
                     origin: bool = False) -> DataFrame:
    """Upsert ``new`` by key over the newest snapshot under ``root`` and write the
    result as the next version; the snapshot being read is never overwritten.
    Rows are range-partitioned and sorted by key, so key lookups skip row groups."""
    previous, v = latest_version(spark, root)
    merged = publish_keyed(new, key, previous, origin=origin)
    path = f"{root}/v={v + 1}"
    merged.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    (spark.createDataFrame([(v + 1,)], "version long").write.mode("overwrite")
     .parquet(f"{root}/_versions/v={v + 1}"))
    return spark.read.parquet(path)


def batch_refresh(ctx: Context, wh: Warehouse, serving_root: str | None = None) -> DataFrame:
    """Rebuild every table in dependency order and report (table_name, row_count).

    Warehouse tables are fully replaced. Serving tables are published by key
    under ``serving_root`` (default: beside the warehouse). Live increments live
    in the speed layer's own store, so this job never touches them.
    """
    spark = ctx.spark
    serving_root = serving_root or f"{wh.root}/serving"
    cleaned = run_ingest(ctx, wh)["user_behavior"]
    category = wh.write_table(ctx.category, "category")
    cmap = wh.write_table(cat_ops.category_map(category), "category_id_desc", sort_by=["category_id"])
    enriched = wh.write_table(
        cat_ops.enrich_with_category(cleaned, cmap).withColumn("day", epoch_day("behavior_timestamp")),
        "category_behavior", partition_by=["day"], varied=VARIED_COLUMNS).drop("day")
    cat_sum = wh.write_table(order_by_buys(metrics.category_behavior_counts(enriched), "category_desc"),
                             "category_behavior_sum")
    # One aggregation per user gives the counters and R/F; the three user tables
    # are cut from its written rows, so no two per-user tables are ever joined.
    summary = wh.write_table(scoring.user_summary(cleaned, broadcast_if_small(cmap, label="category map"),
                                                  ctx.window), "user_summary")
    user_counts = wh.write_table(order_by_buys(summary.select("user_id", *COUNTERS), "user_id"),
                                 "user_behavior_count")
    scores = wh.write_table(scoring.rf_scores(summary.where(F.col("F").isNotNull()).select("user_id", "R", "F")),
                            "user_score_merge")
    profile = wh.write_table(scoring.profile_from_summary(summary), "user_behavior_count_score",
                             sort_by=["user_id"])
    publish_snapshot(spark, cat_sum, "category_desc", f"{serving_root}/category_behavior_sum")
    publish_snapshot(spark, user_counts, "user_id", f"{serving_root}/user_behavior_count")
    publish_snapshot(spark, profile, "user_id", f"{serving_root}/user_behavior_count_score")
    written = {"user_behavior": cleaned, "category": category, "category_id_desc": cmap,
               "category_behavior": enriched, "category_behavior_sum": cat_sum,
               "user_behavior_count": user_counts, "user_score_merge": scores,
               "user_behavior_count_score": profile}
    rows = [(name, written[name].count()) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_named_tables(ctx: Context, root: str, database: str) -> DataFrame:
    """``batch_refresh`` into a new folder under ``root``, after which the tables of
    ``database`` show the new rows; returns (table_name, row_count), counted by name.

    ``user_behavior`` is the kept part of the grouped log under a name of its own, so the
    cleaned log is written once. Serving snapshots are published by key under
    ``root/serving`` and keep keys of earlier runs; the named tables hold this run's rows.
    Folders of earlier runs are left for readers that still use them.
    """
    spark, wh = ctx.spark, Warehouse(ctx.spark, f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}")
    batch_refresh(ctx, wh, f"{root.rstrip('/')}/serving")
    for name in REFRESH_TABLES:
        by_day = ["day"] if name in ("user_behavior", "category_behavior") else None
        if name == "user_behavior":
            path = f"{wh.path('user_behavior_groups')}/reason={cleaning.KEPT}"
            columns = wh.read_table("user_behavior_groups").select(*cleaning.CLEAN_COLUMNS, "day").schema
        else:
            path, columns = wh.path(name), wh.read_table(name).schema
        name_table(spark, database, name, path, columns, by_day)
    rows = [(name, spark.table(f"`{database}`.{name}").count()) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
