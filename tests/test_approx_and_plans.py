"""Approximate queries stay inside their error bounds against exact answers, and
the physical plans have the shape the scale design relies on."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from lambdacart.operators import approx
from lambdacart.operators.metrics import with_day
from lambdacart.plans import queries
from tests.compare import data_dir


def test_approx_daily_uv_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["day"]: r["uv"] for r in queries.daily_pv_uv(spark, folder).collect()}
    approx = {r["day"]: r["uv_estimate"] for r in queries.approx_daily_uv(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_category_uv_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["category_desc"]: r["users"] for r in queries.category_buyers(spark, folder).collect()}
    approx = {r["category_desc"]: r["users_estimate"] for r in queries.approx_category_uv(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_traffic_of_any_range_of_days(spark):
    """Page views are exact and users within 5%, against a plain count of each range."""
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        seen = with_day(queries.ingest_behavior_log(spark, folder)).groupBy("day", "user_id").agg(
            F.count_if(F.col("behavior_type") == "pv").alias("pv")).toPandas()
        rows = queries.range_pv_uv(spark, folder).collect()
        assert len({(r.first_day, r.last_day) for r in rows}) == len(rows) == 45
        for r in rows:
            part = seen[(seen.day >= r.first_day) & (seen.day <= r.last_day)]
            users = part.user_id.nunique()
            assert r.pv == part.pv.sum() and abs(r.uv_estimate - users) <= 0.05 * users


def test_traffic_of_odd_ranges(spark):
    traffic = approx.daily_traffic(spark.createDataFrame(
        [("u1", "pv", 1511568000), ("u1", "pv", 1511654400), ("u2", "buy", 1511654400)],
        "user_id string, behavior_type string, behavior_timestamp long"))
    day = [dt.date(2017, 11, 24) + dt.timedelta(days=i) for i in range(4)]
    asked = [(day[0], day[3]), (day[0], day[3]), (day[2], day[2]), (day[0], day[0]), (day[3], day[1]), (None, day[1])]
    got = approx.range_pv_uv(spark.createDataFrame(asked, "first_day date, last_day date"), traffic).collect()
    assert {tuple(r) for r in got} == {(day[0], day[3], 2, 2.0), (day[2], day[2], 1, 2.0), (day[0], day[0], 0, 0.0),
                                       (day[3], day[1], 0, 0.0), (None, day[1], 0, 0.0)} and len(got) == 5


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    fs = sorted(r["F"] for r in queries.recency_frequency(spark, folder).collect())
    n = len(fs)
    for r in queries.approx_frequency_quantiles(spark, folder).collect():
        ok = [j for j in range(1, n + 1) if fs[j - 1] == r["value"] and abs(j - r["q"] * n) <= 0.01 * n + 1]
        assert ok, (r["q"], r["value"])


def test_approx_top_items_bounds(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        buys = queries.item_behavior_counts(spark, folder).where("buy > 0").collect()
        true = {r["item_id"]: r["buy"] for r in buys}
        b = sum(true.values())
        got = {r["item_id"]: r["buys_estimate"] for r in queries.approx_top_items(spark, folder).collect()}
        for item, n in true.items():
            if n >= 0.001 * b:
                assert item in got
            if n < 0.0005 * b:
                assert item not in got
        assert all(abs(got[i] - true[i]) <= 0.0005 * b for i in got)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_broadcasts_the_category_map(spark):
    plan = _plan(queries.category_buyers(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_has_no_window_over_all_buyers(spark):
    plan = _plan(queries.rf_ranks(spark, data_dir("sf0.01")))
    # The only windows rank distinct R and F values, behind an aggregation;
    # buyer rows reach the ranks by broadcast joins.
    assert plan.count("BroadcastHashJoin") >= 3


def test_scan_prunes_columns(spark):
    plan = _plan(queries.category_conversion_rates(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<code:string,name:string>" in plan
    live_plan = _plan(queries.live_distinct_users(spark, data_dir("sf0.01")))
    scan = [line for line in live_plan.splitlines() if "ReadSchema" in line and "msg_offset" in line]
    assert scan and "msg_key" not in scan[0]


def test_python_only_in_heavy_hitters(spark):
    assert "MapInPandas" in _plan(queries.approx_top_items(spark, data_dir("sf0.01")))
    for q in (queries.user_top_category, queries.top_items_per_category, queries.daily_pv_uv,
              queries.answer_search_requests):
        p = _plan(q(spark, data_dir("sf0.01")))
        assert "Python" not in p and "Pandas" not in p


def test_small_groups_of_users_are_counted_well(spark):
    log = spark.range(100_000).selectExpr("concat('user', id) as user_id", "concat('c', id % 10000) as category_desc")
    off = approx.approx_category_uv(log.union(log)).where("abs(users_estimate - 10) > 0.5")
    assert off.count() == 0
