"""The live layer: parsing messages, outcomes, the serving views, and the speed
layer's exactly-once behaviour across micro-batches, restarts and replays."""

import os

import pytest
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW
from lambdacart.operators import category as cat_ops
from lambdacart.operators import cleaning, live, metrics, scoring, serving
from lambdacart.sources.tables import read_behavior_csv, read_category_csv
from lambdacart.sources.topic import read_event_stream
from lambdacart.streaming import speed_layer
from lambdacart.streaming.store import LiveStore, live_totals
from tests.fixtures import BEHAVIOR_CSV, CATEGORY_CSV, LIVE_JSONL, live_messages, write


def parse_one(spark, value):
    df = live_messages(spark, [value])
    return live.parse_events(df).first()


@pytest.mark.parametrize("value,ok", [
    ('{"user_id":"1","item_id":"2","category_id":"3","pv_val":true}', True),
    ('{"user_id":1,"item_id":"2","category_id":"3","fav_val":null}', True),
    ('{ "category_id" : "3", "item_id":"2", "user_id":"1", "client_ts": 5 }', True),
    ('{"user_id":"","item_id":"2","category_id":"3"}', False),
    ('{"user_id":null,"item_id":"2","category_id":"3"}', False),
    ('{"item_id":"2","category_id":"3"}', False),
    ('{"user_id":"1","item_id":"2","category_id":"3","buy_val":"true"}', False),
    ('{"user_id":"1","item_id":"2","category_id":"3","cart_val":1}', False),
    ('{"user_id":"1","item_id":"2","category', False),
    ("[]", False), ("", False), (None, False), ("null", False), ('"text"', False),
])
def test_parse_status(spark, value, ok):
    row = parse_one(spark, value)
    assert row["status"] == ("ok" if ok else "reject")
    if not ok:
        assert row["user_id"] is None and row["pv_val"] is None


def test_parse_keeps_exact_id_text(spark):
    row = parse_one(spark, '{"user_id":" 1\\u00e9","item_id":12345,"category_id":"c\\"1"}')
    assert (row["user_id"], row["item_id"], row["category_id"]) == (" 1é", "12345", 'c"1')
    assert (row["pv_val"], row["fav_val"], row["cart_val"], row["buy_val"]) == (False,) * 4


@pytest.fixture()
def batch(spark, tmp_path):
    raw = read_behavior_csv(spark, write(tmp_path, "log.csv", BEHAVIOR_CSV))
    category = read_category_csv(spark, write(tmp_path, "category.csv", CATEGORY_CSV))
    cleaned = cleaning.clean_behavior(raw, DEFAULT_WINDOW)
    cmap = cat_ops.category_map(category)
    enriched = cat_ops.enrich_with_category(cleaned, cmap)
    profile = scoring.user_profile(metrics.user_behavior_counts(cleaned),
                                   scoring.rf_scores(scoring.recency_frequency(enriched, DEFAULT_WINDOW)))
    return {"cmap": cmap, "category_counts": metrics.category_behavior_counts(enriched), "profile": profile}


def outcomes(spark, cmap):
    msgs = live.dedupe_messages(live_messages(spark))
    return live.event_status(live.resolve_category(live.parse_events(msgs), cmap))


def test_event_status(spark, batch):
    got = {r["msg_offset"]: (r["outcome"], r["message"]) for r in outcomes(spark, batch["cmap"]).collect()}
    assert got[0] == ("applied", "finished increment forc1 u1")
    assert got[3] == ("no_category", "No category for idc9")
    assert got[4] == ("no_flags", None)
    assert got[5] == ("rejected", None)


def test_serving_views_add_live_increments(spark, batch):
    applied = outcomes(spark, batch["cmap"]).where(F.col("outcome") == "applied")
    totals = live.event_deltas(applied)
    cat_view = serving.merge_serving_view(batch["category_counts"],
                                          live.scope_rows(totals, "category", "category_desc"), "category_desc")
    got = {r["category_desc"]: tuple(r)[1:] for r in cat_view.collect()}
    assert got == {"Books": (4, 1, 0, 4), "Home, Garden": (0, 0, 2, 1)}
    user_view = serving.merge_serving_view(batch["profile"], live.scope_rows(totals, "user", "user_id"), "user_id")
    got = {r["user_id"]: r for r in user_view.collect()}
    assert tuple(got["u1"])[1:5] == (4, 0, 0, 5) and got["u1"]["F"] == 2
    assert tuple(got["u2"])[1:5] == (0, 0, 1, 1)
    assert tuple(got["u3"])[1:5] == (0, 0, 1, 0) and got["u3"]["score"] is None
    assert "u5" not in got


def _write_topic_files(spark, folder, values, per_file, start=0, partition=0):
    """Split messages into files of ``per_file`` messages each."""
    for i in range(0, len(values), per_file):
        live_messages(spark, values[i:i + per_file], partition=partition, start=start + i) \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{start + i:06d}"))


def _flat(folder):
    """Files of all sub-folders as one flat folder, as the stream source reads them."""
    out = folder + "-flat"
    os.makedirs(out, exist_ok=True)
    for sub in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, sub, f), os.path.join(out, f"{sub}-{f}"))
    return out


def _run(spark, source, cmap, store):
    stream = read_event_stream(spark, source, max_files_per_trigger=1)
    q = speed_layer.run_speed_layer(stream, cmap, store, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def _totals(spark, store):
    return {(r["scope"], r["key"]): tuple(r)[2:] for r in live_totals(spark, store).collect()}


EXPECTED = {("category", "Books"): (2, 0, 0, 2), ("category", "Home, Garden"): (0, 0, 1, 0),
            ("user", "u1"): (2, 0, 0, 2), ("user", "u3"): (0, 0, 1, 0)}


def test_speed_layer_counts_each_offset_once_across_batches(spark, batch, tmp_path):
    src = str(tmp_path / "topic")
    _write_topic_files(spark, src, LIVE_JSONL, per_file=2)
    # A replay: offsets 0 and 1 read again, in a later file.
    live_messages(spark, LIVE_JSONL[:2], start=0).coalesce(1).write.parquet(os.path.join(src, "part-replay"))
    flat = _flat(src)
    store = LiveStore(str(tmp_path / "store"))
    _run(spark, flat, batch["cmap"], store)
    assert _totals(spark, store) == EXPECTED
    rejects = spark.read.parquet(store.rejects).collect()
    assert {r["reason"] for r in rejects} == {"rejected", "no_category"}


def test_speed_layer_restart_resumes_without_double_count(spark, batch, tmp_path):
    src = str(tmp_path / "topic")
    _write_topic_files(spark, src, LIVE_JSONL[:3], per_file=1)
    flat = _flat(src)
    store = LiveStore(str(tmp_path / "store"))
    _run(spark, flat, batch["cmap"], store)
    # More messages arrive, including a replay of offset 2, then the job restarts.
    live_messages(spark, LIVE_JSONL[2:], start=2).coalesce(1).write.parquet(str(tmp_path / "more"))
    for f in os.listdir(tmp_path / "more"):
        if f.endswith(".parquet"):
            os.link(tmp_path / "more" / f, os.path.join(flat, f"more-{f}"))
    _run(spark, flat, batch["cmap"], store)
    assert _totals(spark, store) == EXPECTED


def test_replayed_batch_rewrites_its_own_outputs(spark, batch, tmp_path):
    store = LiveStore(str(tmp_path / "store"))
    cmap = batch["cmap"]
    msgs = live_messages(spark)
    speed_layer.process_batch(msgs, 0, store, cmap)
    speed_layer.process_batch(msgs, 0, store, cmap)
    assert _totals(spark, store) == EXPECTED


def test_compaction_keeps_totals(spark, batch, tmp_path):
    store = LiveStore(str(tmp_path / "store"))
    cmap = batch["cmap"]
    msgs = live_messages(spark)
    speed_layer.process_batch(msgs.where("msg_offset < 3"), 0, store, cmap)
    speed_layer.process_batch(msgs.where("msg_offset >= 2"), 1, store, cmap)
    assert speed_layer.compact_deltas(spark, store) == 1
    assert _totals(spark, store) == EXPECTED
    speed_layer.process_batch(live_messages(spark, LIVE_JSONL[:1], start=100), 2, store, cmap)
    after = _totals(spark, store)
    assert after[("category", "Books")] == (3, 0, 0, 3)
    assert speed_layer.compact_deltas(spark, store) == 2
    assert _totals(spark, store) == after


@pytest.mark.parametrize("scope, key, want", [
    ("category", "category_desc", {"Books": (2, 0, 0, 2), "Home, Garden": (0, 0, 1, 0)}),
    ("user", "user_id", {"u1": (2, 0, 0, 2), "u3": (0, 0, 1, 0)})])
def test_running_counters_keep_no_state_per_message(spark, batch, tmp_path, scope, key, want):
    src = str(tmp_path / "topic")
    _write_topic_files(spark, src, LIVE_JSONL, per_file=3)
    live_messages(spark, LIVE_JSONL[:2], start=0).coalesce(1).write.parquet(os.path.join(src, "part-replay"))
    store = LiveStore(str(tmp_path / "running"))
    _run(spark, _flat(src), batch["cmap"], store)
    assert {r[key]: tuple(r)[1:] for r in live.scope_rows(live_totals(spark, store), scope, key).collect()} == want
    assert not os.path.exists(os.path.join(store.checkpoint, "state"))


def test_archive_lands_each_message_once(spark, tmp_path):
    src = str(tmp_path / "topic")
    _write_topic_files(spark, src, LIVE_JSONL, per_file=2)
    live_messages(spark, LIVE_JSONL[:2], start=0).coalesce(1).write.parquet(os.path.join(src, "part-replay"))
    flat = _flat(src)
    store = LiveStore(str(tmp_path / "store"))
    stream = read_event_stream(spark, flat, max_files_per_trigger=1)
    q = speed_layer.run_archive(stream, store, trigger={"availableNow": True})
    q.awaitTermination()
    rows = speed_layer.read_archive(spark, store).collect()
    assert sorted(r["msg_offset"] for r in rows) == list(range(len(LIVE_JSONL)))


def test_stream_totals_equal_batch_totals(spark):
    """The speed layer run over the topic table adds up to what the batch form of
    the same operators computes, which the serving views use."""
    from lambdacart.plans import queries
    from lambdacart.plans.context import Context
    from tests.compare import data_dir
    folder = data_dir("sf0.01")
    streamed = {(r["scope"], r["key"]): tuple(r)[2:] for r in queries.speed_layer_job(spark, folder).collect()}
    batch = {(r["scope"], r["key"]): tuple(r)[2:] for r in Context(spark, folder).live_totals.collect()}
    assert streamed == batch and streamed


def test_late_messages_count_in_their_own_hour(spark, batch, tmp_path):
    import datetime as dt
    from lambdacart.schemas import LIVE_MESSAGE
    from lambdacart.streaming.store import live_hourly_totals
    value = LIVE_JSONL[0]
    # Made-up topic rows: the third message arrives last but carries a time two hours earlier.
    t = dt.datetime(2017, 12, 4, 10, 30)
    rows = [(0, 0, t, None, value), (1, 0, t + dt.timedelta(hours=1), None, value),
            (2, 0, t - dt.timedelta(hours=2), None, value)]
    store = LiveStore(str(tmp_path / "store"))
    msgs = spark.createDataFrame(rows, LIVE_MESSAGE)
    speed_layer.process_batch(msgs.where("msg_offset < 2"), 0, store, batch["cmap"])
    speed_layer.process_batch(msgs.where("msg_offset = 2"), 1, store, batch["cmap"])
    got = {r["window_start"].hour: r["pv"] for r in live_hourly_totals(spark, store).collect()}
    assert got == {10: 1, 11: 1, 8: 1}

    # After compaction only the snapshot and later batches are read.
    assert speed_layer.compact_deltas(spark, store) == 1
    speed_layer.process_batch(spark.createDataFrame([(3, 0, t, None, value)], LIVE_MESSAGE), 2, store, batch["cmap"])
    totals = live_hourly_totals(spark, store)
    assert {r["window_start"].hour: r["pv"] for r in totals.collect()} == {10: 2, 11: 1, 8: 1}
    assert not [f for f in totals.inputFiles() if "hourly/batch_id=0" in f or "hourly/batch_id=1" in f]
    assert speed_layer.compact_deltas(spark, store) == 2
    assert {r["window_start"].hour: r["pv"] for r in live_hourly_totals(spark, store).collect()} == {10: 2, 11: 1, 8: 1}


def test_speed_layer_on_its_two_second_trigger(spark, batch, tmp_path):
    src = str(tmp_path / "topic")
    _write_topic_files(spark, src, LIVE_JSONL, per_file=3)
    flat = _flat(src)
    store = LiveStore(str(tmp_path / "store"))
    stream = read_event_stream(spark, flat, max_files_per_trigger=1)
    q = speed_layer.run_speed_layer(stream, batch["cmap"], store)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert _totals(spark, store) == EXPECTED
