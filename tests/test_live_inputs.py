"""Live messages that are easy to lose or to misread. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lambdacart.functions.messages import parse_message
from lambdacart.operators.live import scope_rows
from lambdacart.operators.serving import cells_to_rows
from lambdacart.plans.batch import latest_version, publish_snapshot
from lambdacart.sources.topic import read_event_stream, write_events
from lambdacart.streaming.speed_layer import run_speed_layer
from lambdacart.streaming.store import LiveStore, last_finished_batch, live_totals

REST = '"item_id":"i","category_id":"c1","pv_val":true'


def test_every_line_of_a_text_topic_counts(spark, tmp_path):
    topic, store = str(tmp_path / "topic"), LiveStore(str(tmp_path / "store"))
    values = [(f'{{"user_id":"u{i % 3}",{REST}}}',) for i in range(20)]
    cmap = spark.createDataFrame([("c1", "Books")], "category_id string, category_desc string")
    write_events(spark.createDataFrame(values, "value string"), topic)
    for _ in range(2):  # a restart adds nothing
        run_speed_layer(read_event_stream(spark, topic, fmt="text"), cmap, store,
                        trigger={"availableNow": True}).awaitTermination()
        assert spark.read.parquet(store.finished).agg(F.sum("messages")).first()[0] == 20


def test_damaged_markers_are_not_taken_for_missing(spark, tmp_path):
    assert latest_version(spark, str(tmp_path / "none")) == (None, 0)
    root = tmp_path / "table"
    new = spark.createDataFrame([("a", 1)], "k string, n long")
    publish_snapshot(spark, new, "k", str(root))
    publish_snapshot(spark, spark.createDataFrame([("b", 2)], "k string, n long"), "k", str(root))
    table, version = latest_version(spark, str(root))
    assert version == 2 and {(r.k, r.n) for r in table.collect()} == {("a", 1), ("b", 2)}
    folder = tmp_path / "store" / "finished" / "batch_id=0"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("damaged")
    with pytest.raises(Exception):
        last_finished_batch(spark, LiveStore(str(tmp_path / "store")))


@pytest.mark.parametrize("value, user", [
    (f'{{"user_id":12.50,{REST}}}', "12.50"), (f'{{"user_id":1e3,{REST}}}', "1e3"),
    (f'{{"user_id":100.0,{REST}}}', "100.0"), (f'{{"user_id":{"9" * 42},{REST}}}', "9" * 42),
    (f'{{"user_id":"u",{REST}}} trailing', None), (f'{{"user_id":"u",{REST}}}}}', None),
    (f'{{"user_id":"u",{REST}}}{{"user_id":"v",{REST}}}', None), (f' {{"user_id":"u",{REST}}} ', "u")])
def test_ids_as_written_and_whole_messages_only(spark, value, user):
    got = spark.createDataFrame([(value,)], "value string").select(parse_message("value").alias("p")).first().p
    assert (got.ok, got.user_id) == (user is not None, user)


def test_qualifier_starts_at_the_first_colon(spark):
    cells = spark.createDataFrame([("t", "k", "info:x:pv", 1, bytearray(8)), ("t", "k", "info:buy", 1, bytearray(7) + b"\x02")],
                                  "store_table string, row_key string, column string, cell_time long, value binary")
    row = cells_to_rows(cells).first()
    assert (row.pv, row.buy) == (None, 2)


def test_running_counters_count_every_line_of_a_text_topic(spark, tmp_path):
    topic, store = str(tmp_path / "topic"), LiveStore(str(tmp_path / "running"))
    values = [(f'{{"user_id":"u{i % 3}",{REST}}}',) for i in range(20)]
    cmap = spark.createDataFrame([("c1", "Books")], "category_id string, category_desc string")
    write_events(spark.createDataFrame(values, "value string"), topic)
    run_speed_layer(read_event_stream(spark, topic, fmt="text"), cmap, store,
                    trigger={"availableNow": True}).awaitTermination()
    totals = scope_rows(live_totals(spark, store), "category", "category_desc")
    assert [tuple(r) for r in totals.collect()] == [("Books", 20, 0, 0, 0)]
