"""One function per report or table: ``name(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of the shop's input tables as Parquet
(``behavior_log``, ``category``, ``live_events``, ``submissions``,
``search_requests``, ``serving_cells``). Functions that write tables or run a
stream do so in a new folder under the session's checkpoint directory and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW, new_workspace
from lambdacart.functions.epoch import epoch_day
from lambdacart.operators import affinity, approx, category as cat_ops, cleaning, live as live_ops
from lambdacart.operators import metrics, prices, scoring, serving, submissions as sub_ops, topk
from lambdacart.plans import batch, service
from lambdacart.plans.context import Context
from lambdacart.schemas import COUNTERS, SCORE_COLUMNS
from lambdacart.sources.tables import Warehouse
from lambdacart.sources.topic import read_event_stream, write_events
from lambdacart.streaming import speed_layer
from lambdacart.streaming.store import LiveStore, live_hourly_totals, live_totals

CLEAN_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type", "behavior_timestamp",
                 "behavior_date")
ENRICHED_COLUMNS = ("user_id", "item_id", "category_id", "category_desc", "behavior_type",
                    "behavior_timestamp", "behavior_date")

# The first day that stays live when the day after the log is absorbed.
ABSORBED_UNTIL = DEFAULT_WINDOW.as_of + dt.timedelta(days=1)


def _ctx(spark: SparkSession, data_dir: str) -> Context:
    return Context(spark, data_dir)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, label))


# Batch layer: cleaning and its audits.

def ingest_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw log and write ``user_behavior`` (with its quality report and
    quarantine from the same read); returns the cleaned table."""
    ctx = _ctx(spark, data_dir)
    out = batch.run_ingest(ctx, _warehouse(spark, "ingest"))
    return out["user_behavior"].select(*CLEAN_COLUMNS)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return batch.run_ingest(ctx, _warehouse(spark, "ingest"))["ingest_quality"]


def behavior_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their reason, from the table written beside the cleaned log."""
    return batch.run_ingest(_ctx(spark, data_dir), _warehouse(spark, "ingest"))["user_behavior_quarantine"]


def behavior_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_days(_ctx(spark, data_dir).raw_behavior)


def behavior_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_behavior_types(_ctx(spark, data_dir).cleaned)


# Category dimension.

def load_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return _warehouse(spark, "category").write_table(ctx.category, "category")


def build_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return batch.publish_snapshot(spark, ctx.category_map, "category_id",
                                  f"{new_workspace(spark, 'serving')}/category_id_desc")


def category_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat_ops.code_conflicts(_ctx(spark, data_dir).category)


def enrich_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    by_day = ctx.enriched.withColumn("day", epoch_day("behavior_timestamp"))
    return _warehouse(spark, "enrich").write_table(by_day, "category_behavior", partition_by=["day"]).select(
        *ENRICHED_COLUMNS)


def unknown_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return cat_ops.unknown_category_codes(ctx.cleaned, ctx.category_map,
                                          broadcast=ctx.broadcast_category_map)


def preview_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    order = ["user_id", "item_id", "category_id", "behavior_type", "behavior_timestamp"]
    return topk.preview(_ctx(spark, data_dir).enriched, order, 5)


# Counters and serving tables of the batch layer.

def build_category_behavior_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    root = f"{new_workspace(spark, 'serving')}/category_behavior_sum"
    published = batch.publish_snapshot(spark, ctx.category_counts, "category_desc", root)
    return topk.order_by_buys(published, "category_desc")


def build_user_behavior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    root = f"{new_workspace(spark, 'serving')}/user_behavior_count"
    published = batch.publish_snapshot(spark, ctx.user_counts, "user_id", root)
    return topk.order_by_buys(published, "user_id")


def build_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return _warehouse(spark, "scores").write_table(ctx.scores, "user_score_merge")


def build_user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every buyer's score by recency, frequency and money spent at the prices in force."""
    ctx = _ctx(spark, data_dir)
    return _warehouse(spark, "scores").write_table(prices.rfm_scores(ctx.enriched, ctx.table("item_prices"), ctx.window),
                                                   "user_rfm_score")


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of category names that the same users buy in, with their lift over chance."""
    baskets = affinity.bought_categories(_ctx(spark, data_dir).enriched)
    return affinity.category_affinity(_warehouse(spark, "baskets").write_table(baskets, "bought_categories"))


def build_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    root = f"{new_workspace(spark, 'serving')}/user_behavior_count_score"
    return batch.publish_snapshot(spark, ctx.profile, "user_id", root)


def build_user_profile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).profile_all


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return batch.batch_refresh(ctx, _warehouse(spark, "refresh"))


# Metrics.

def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_users(_ctx(spark, data_dir).user_counts)


def total_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_pv_uv(_ctx(spark, data_dir).cleaned)


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_pv_uv(_ctx(spark, data_dir).cleaned)


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.repurchase_rate(_ctx(spark, data_dir).user_counts)


def daily_category_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_category_behavior(_ctx(spark, data_dir).enriched)


def hourly_behavior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_behavior_profile(_ctx(spark, data_dir).cleaned)


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_conversion_rates(_ctx(spark, data_dir).category_counts)


def category_buy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_buy_share(_ctx(spark, data_dir).category_counts)


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_funnel(_ctx(spark, data_dir).cleaned)


def item_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.item_behavior_counts(_ctx(spark, data_dir).cleaned)


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_items_per_category(_ctx(spark, data_dir).enriched, 10)


def category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_buyers(_ctx(spark, data_dir).enriched)


def user_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_top_category(_ctx(spark, data_dir).enriched)


def item_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.item_repurchase_rate(_ctx(spark, data_dir).cleaned)


def daily_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_new_buyers(_ctx(spark, data_dir).cleaned)


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_activity_span(_ctx(spark, data_dir).cleaned)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cart_abandonment(_ctx(spark, data_dir).cleaned)


def view_to_buy_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.view_to_buy_seconds(_ctx(spark, data_dir).cleaned)


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.purchase_paths(_ctx(spark, data_dir).cleaned)


def session_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.session_behavior(_ctx(spark, data_dir).cleaned)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return metrics.user_retention(ctx.cleaned, ctx.window)


def category_daily_buy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return metrics.category_daily_buy_change(ctx.enriched, ctx.window, ctx.category_names)


# Scoring.

def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).recency_frequency


def rf_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rf_ranks(_ctx(spark, data_dir).recency_frequency)


def rf_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rf_quintile_scores(_ctx(spark, data_dir).recency_frequency)


def rf_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rf_segment_counts(_ctx(spark, data_dir).scores)


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_buyers(_ctx(spark, data_dir).user_counts, 10)


def top_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_scored_users(_ctx(spark, data_dir).scores, 5)


# Learned views of the shoppers.


# Approximate metrics.

def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_uv(_ctx(spark, data_dir).cleaned)


def approx_category_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_category_uv(_ctx(spark, data_dir).enriched)


def range_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of every range of days in the window, from one stored summary per day."""
    ctx = _ctx(spark, data_dir)
    traffic = _warehouse(spark, "traffic").write_table(approx.daily_traffic(ctx.cleaned), "daily_traffic")
    last = F.lit(ctx.window.end)
    ranges = spark.range(ctx.window.days).select(F.date_add(F.lit(ctx.window.start), F.col("id").cast("int")).alias("first_day"))
    return approx.range_pv_uv(ranges.select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day")), traffic)


def approx_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_frequency_quantiles(_ctx(spark, data_dir).recency_frequency)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_items(_ctx(spark, data_dir).cleaned)


# Serving store cells and snapshots.

def decode_serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.cells_to_rows(_ctx(spark, data_dir).table("serving_cells"))


def export_serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of both serving tables, written for bulk load and read back."""
    ctx = _ctx(spark, data_dir)
    cells = serving.rows_to_cells(ctx.category_summary, serving.CATEGORY_TABLE).unionByName(
        serving.rows_to_cells(ctx.profile, serving.USER_TABLE))
    wh = _warehouse(spark, "cells")
    return wh.write_table(cells, "serving_cells", sort_by=["store_table", "row_key", "column"])


def upsert_category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    previous = serving.decoded_snapshot(ctx.table("serving_cells"), serving.CATEGORY_TABLE)
    merged = serving.publish_keyed(ctx.category_counts.select("category_desc", *COUNTERS),
                                   "category_desc", previous, origin=True)
    return _warehouse(spark, "snapshot").write_table(merged, "category_behavior_sum",
                                                      sort_by=["category_desc"])


def upsert_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    previous = serving.decoded_snapshot(ctx.table("serving_cells"), serving.USER_TABLE)
    merged = serving.publish_keyed(ctx.profile, "user_id", previous, origin=True)
    return _warehouse(spark, "snapshot").write_table(merged, "user_behavior_count_score",
                                                      sort_by=["user_id"])


# Web form submissions.

def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub_ops.normalize_submissions(_ctx(spark, data_dir).table("submissions"))


def publish_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions as topic messages; written to a folder of text files (the
    offline topic) and returned with their submission ids."""
    records = sub_ops.normalize_submissions(_ctx(spark, data_dir).table("submissions"))
    messages = sub_ops.encode_events(records)
    wh = _warehouse(spark, "topic")
    written = wh.write_table(messages, "submission_messages")
    write_events(written, wh.path("topic"))
    return written


# Live layer.

def parse_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    parsed = live_ops.parse_events(ctx.live_messages)
    return parsed.select("topic_partition", "msg_offset", "user_id", "item_id", "category_id",
                         "pv_val", "fav_val", "cart_val", "buy_val", "status")


def live_event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).live_outcomes.select(
        "topic_partition", "msg_offset", "user_id", "category_id",
        F.col("outcome").alias("status"), "message")


def _run_stream_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_speed_layer_once(spark: SparkSession, data_dir: str) -> LiveStore:
    """Run the speed layer over the topic table until it is consumed."""
    ctx = _ctx(spark, data_dir)
    store = LiveStore(new_workspace(spark, "speed"))
    stream = read_event_stream(spark, f"{data_dir.rstrip('/')}/live_events.parquet")
    q = speed_layer.run_speed_layer(stream, ctx.category_map, store, trigger={"availableNow": True})
    _run_stream_to_end(q)
    return store


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_speed_layer_once(spark, data_dir)
    return live_totals(spark, store)


def compact_live_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_speed_layer_once(spark, data_dir)
    through = speed_layer.compact_deltas(spark, store)
    snap = spark.read.parquet(f"{store.snapshots}/through={through}")
    return live_ops.sum_deltas(snap)


def archive_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    _ctx(spark, data_dir)
    store = LiveStore(new_workspace(spark, "archive"))
    stream = read_event_stream(spark, f"{data_dir.rstrip('/')}/live_events.parquet")
    _run_stream_to_end(speed_layer.run_archive(stream, store, trigger={"availableNow": True}))
    return speed_layer.read_archive(spark, store)


def live_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counters per category name, as the speed layer's store holds them."""
    totals = live_totals(spark, run_speed_layer_once(spark, data_dir))
    return live_ops.scope_rows(totals, "category", "category_desc")


def live_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counters per user, likewise."""
    return live_ops.scope_rows(live_totals(spark, run_speed_layer_once(spark, data_dir)), "user", "user_id")


def live_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly live counters as the speed layer keeps them, per micro-batch."""
    return live_hourly_totals(spark, run_speed_layer_once(spark, data_dir))


def live_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_ops.live_distinct_users(_ctx(spark, data_dir).live_applied)


# Serving views and lookups: batch counters plus live increments.

def _category_view(ctx: Context, counts: DataFrame | None = None) -> DataFrame:
    deltas = live_ops.scope_rows(ctx.live_totals, "category", "category_desc")
    return serving.merge_serving_view(ctx.category_counts if counts is None else counts, deltas, "category_desc")


def _user_view(ctx: Context) -> DataFrame:
    deltas = live_ops.scope_rows(ctx.live_totals, "user", "user_id")
    return serving.merge_serving_view(ctx.profile, deltas, "user_id")


def serving_category_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _category_view(_ctx(spark, data_dir))


def serving_user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_view(_ctx(spark, data_dir)).select("user_id", *COUNTERS, *SCORE_COLUMNS)


def lookup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return serving.lookup_categories(ctx.table("search_requests"), _category_view(ctx), ctx.category_map)


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return serving.lookup_users(ctx.table("search_requests"), _user_view(ctx))


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return serving.answer_search_requests(ctx.table("search_requests"), _category_view(ctx, ctx.category_summary),
                                          _user_view(ctx), ctx.category_map)


def answer_requests_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers from the store's cells plus live increments, without the behaviour log."""
    ctx = _ctx(spark, data_dir)
    views = {}
    for scope, table, key in (("category", serving.CATEGORY_TABLE, "category_desc"),
                              ("user", serving.USER_TABLE, "user_id")):
        views[scope] = serving.merge_serving_view(serving.decoded_snapshot(ctx.table("serving_cells"), table),
                                                  live_ops.scope_rows(ctx.live_totals, scope, key), key)
    return serving.answer_search_requests(ctx.table("search_requests"), views["category"], views["user"])


def _published(spark: SparkSession, data_dir: str) -> tuple[str, LiveStore]:
    """Serving tables published from the log, and the live store after all of the topic."""
    root = new_workspace(spark, "service")
    service.publish_batch(_ctx(spark, data_dir), root)
    return root, run_speed_layer_once(spark, data_dir)


def answer_published_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers from the published serving tables and the live store, as a lookup service gives them."""
    root, live = _published(spark, data_dir)
    return service.answer_requests(spark, root, live, _ctx(spark, data_dir).table("search_requests"))


def absorb_live_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user serving table after the first live day, up to ABSORBED_UNTIL, moved into it."""
    root, live = _published(spark, data_dir)
    return service.absorb_days(spark, root, live, ABSORBED_UNTIL).buyers


def format_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.format_report(answer_search_requests(spark, data_dir))
