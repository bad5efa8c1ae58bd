"""The command-line jobs and reports built from a refreshed warehouse."""

from lambdacart.__main__ import main
from lambdacart.operators import metrics
from lambdacart.plans.context import Context
from lambdacart.streaming.store import LiveStore, live_totals
from tests.compare import data_dir


def test_batch_refresh_then_reports_from_the_warehouse(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = str(tmp_path / "wh")
    assert main(["batch-refresh", folder, wh]) == 0
    from_wh = Context.from_warehouse(spark, folder, wh)
    from_raw = Context(spark, folder)
    a = sorted(map(tuple, metrics.category_behavior_counts(from_wh.enriched).collect()))
    b = sorted(map(tuple, metrics.category_behavior_counts(from_raw.enriched).collect()))
    assert a == b and a
    assert from_wh.cleaned.count() == from_raw.cleaned.count()
    for table, expected in (("user_behavior_count_score", from_raw.profile), ("user_score_merge", from_raw.scores),
                            ("user_behavior_count", from_raw.user_counts)):
        written = spark.read.parquet(f"{wh}/{table}")
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect())), table


def test_speed_layer_and_compact_commands(spark, tmp_path):
    folder = data_dir("sf0.001")
    store = str(tmp_path / "store")
    assert main(["speed-layer", folder, store, "--once"]) == 0
    before = sorted(map(tuple, live_totals(spark, LiveStore(store)).collect()))
    assert main(["compact", store]) == 0
    assert sorted(map(tuple, live_totals(spark, LiveStore(store)).collect())) == before and before
