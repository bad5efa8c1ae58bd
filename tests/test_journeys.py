"""Sessions, purchase paths and retention on small logs with known answers, and the
batch refresh from CSV files. All rows are made up for the tests."""

import datetime as dt

from lambdacart.operators import metrics
from lambdacart.plans.batch import batch_refresh
from lambdacart.plans.context import Context
from lambdacart.sources.tables import Warehouse
from tests.fixtures import BEHAVIOR_CSV, CATEGORY_CSV, write

MIDNIGHT = 1511654400  # 2017-11-26 00:00:00 UTC


def log(spark, *rows):
    """Cleaned rows (user, item, behaviour, second after MIDNIGHT)."""
    return spark.createDataFrame([(u, i, kind, MIDNIGHT + at) for u, i, kind, at in rows],
                                 "user_id string, item_id string, behavior_type string, behavior_timestamp long")


def test_sessions_end_after_a_gap_and_cross_midnight(spark):
    rows = log(spark, ("a", "i", "pv", -900), ("a", "i", "buy", 900), ("a", "j", "pv", 900),
               ("a", "i", "pv", 2701), ("b", "i", "buy", 0), ("b", "i", "pv", 1))
    found = {(r.user_id, r.session_start - MIDNIGHT): (r.seconds, r["rows"], r.ended_in_buy)
             for r in metrics.session_behavior(rows).collect()}
    assert found == {("a", -900): (1800, 3, True), ("a", 2701): (0, 1, False), ("b", 0): (1, 2, False)}


def test_purchase_paths_count_steps_up_to_the_first_buy(spark):
    rows = log(spark, ("a", "i", "pv", 1), ("a", "i", "buy", 2), ("a", "i", "cart", 3), ("b", "i", "pv", 5),
               ("b", "j", "buy", 5), ("b", "j", "fav", 5), ("c", "i", "buy", 1), ("c", "i", "pv", 2), ("c", "k", "share", 2))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in metrics.purchase_paths(rows).collect()}
    assert found == {(True, False, False): (2, 1, 0.5), (False, True, False): (1, 1, 1.0),
                     (False, False, False): (1, 1, 1.0)}


def test_retention_fills_days_without_visits(spark):
    day = 86400
    rows = log(spark, ("a", "i", "pv", 5 * day), ("a", "i", "pv", 7 * day), ("b", "i", "pv", 5 * day),
               ("b", "i", "pv", 5 * day + 1), ("c", "i", "pv", 7 * day))
    found = sorted(tuple(r) for r in metrics.user_retention(rows).collect())
    first, last = dt.date(2017, 12, 1), dt.date(2017, 12, 3)
    assert found == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (last, 0, 1, 1, 1.0)]


def test_refresh_from_csv_files_twice(spark, tmp_path):
    write(tmp_path, "behavior_log.csv", BEHAVIOR_CSV)
    write(tmp_path, "category.csv", CATEGORY_CSV)
    expected = {"user_behavior": 9, "category": 3, "category_id_desc": 3, "category_behavior": 8,
                "category_behavior_sum": 2, "user_behavior_count": 3, "user_score_merge": 2,
                "user_behavior_count_score": 2}
    for _ in range(2):
        tables = batch_refresh(Context(spark, str(tmp_path), input_format="csv"),
                               Warehouse(spark, str(tmp_path / "warehouse")))
        assert {r.table_name: r.row_count for r in tables.collect()} == expected
