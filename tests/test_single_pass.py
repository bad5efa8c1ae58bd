"""Jobs clean the behaviour log once, and their tasks stay small."""

import pytest

from lambdacart.config import prepare_session
from lambdacart.plans import queries
from tests.compare import data_dir


def reads_log(df) -> bool:
    return any("behavior_log" in f for f in df.inputFiles())


@pytest.mark.parametrize("name", ["upsert_user_snapshot", "format_search_report", "build_user_profile_all"])
def test_profiles_read_written_summaries(spark, name):
    assert not reads_log(getattr(queries, name)(spark, data_dir("sf0.001")))


def test_publishing_cleans_the_log_once(spark, monkeypatch, tmp_path):
    from lambdacart.plans import service
    from lambdacart.plans.context import Context
    ctx = Context(spark, data_dir("sf0.001"))
    assert not reads_log(ctx.user_summary) and not reads_log(ctx.category_summary)
    monkeypatch.setitem(ctx.__dict__, "cleaned", None)
    monkeypatch.setitem(ctx.__dict__, "enriched", None)
    assert service.publish_batch(ctx, str(tmp_path)).version == 1


def test_only_buys_are_deduplicated_for_daily_changes(spark):
    plan = queries.category_daily_buy_change(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    by_row = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "user_id" in line]
    assert len(by_row) == 1


@pytest.mark.parametrize("setting, most", [("spark.sql.files.maxPartitionBytes", 32 << 20),
                                           ("spark.sql.adaptive.advisoryPartitionSizeInBytes", 16 << 20)])
def test_tasks_stay_small(spark, setting, most):
    session = spark.newSession()
    session.conf.set(setting, "1g")
    assert prepare_session(session).conf.get(setting) == f"{most}b"
    session.conf.set(setting, "8m")
    assert prepare_session(session).conf.get(setting) == "8m"
