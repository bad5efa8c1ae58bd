"""The batch layer on the hand-made log: cleaning decisions, counters and scores."""

import pytest
from pyspark.sql import functions as F

from lambdacart.config import DEFAULT_WINDOW
from lambdacart.operators import category as cat_ops
from lambdacart.operators import cleaning, metrics, scoring, topk
from lambdacart.sources.tables import read_behavior_csv, read_category_csv
from tests.fixtures import BEHAVIOR_CSV, CATEGORY_CSV, write


@pytest.fixture()
def frames(spark, tmp_path):
    raw = read_behavior_csv(spark, write(tmp_path, "log.csv", BEHAVIOR_CSV))
    category = read_category_csv(spark, write(tmp_path, "category.csv", CATEGORY_CSV))
    cleaned = cleaning.clean_behavior(raw, DEFAULT_WINDOW)
    cmap = cat_ops.category_map(category)
    enriched = cat_ops.enrich_with_category(cleaned, cmap)
    return {"raw": raw, "category": category, "cleaned": cleaned, "cmap": cmap, "enriched": enriched}


def counts(df, key):
    return {r[key]: (r["pv"], r["fav"], r["cart"], r["buy"]) for r in df.collect()}


def test_csv_reader_keeps_short_rows_and_quoted_commas(frames):
    assert frames["raw"].count() == 15
    names = {r["name"] for r in frames["category"].collect()}
    assert "Home, Garden" in names


def test_cleaning_and_enrichment_row_counts(frames):
    assert frames["cleaned"].count() == 9
    assert frames["enriched"].count() == 8


def test_cleaned_log_has_readable_time(frames):
    row = frames["cleaned"].where("behavior_timestamp = 1511975142").first()
    assert row["behavior_date"] == "2017-11-29 17:05:42"


def test_category_counts(frames):
    got = counts(metrics.category_behavior_counts(frames["enriched"]), "category_desc")
    assert got == {"Books": (2, 1, 0, 2), "Home, Garden": (0, 0, 1, 1)}


def test_user_counts_include_unknown_categories(frames):
    got = counts(metrics.user_behavior_counts(frames["cleaned"]), "user_id")
    assert got == {"u1": (2, 0, 0, 3), "u2": (0, 0, 1, 1), "u3": (0, 1, 0, 0)}


def test_totals_and_repurchase(frames):
    uc = metrics.user_behavior_counts(frames["cleaned"])
    assert metrics.total_users(uc).first()[0] == 3
    row = metrics.total_pv_uv(frames["cleaned"]).first()
    assert (row["pv"], row["uv"]) == (2, 3)
    assert metrics.repurchase_rate(uc).first()[0] == 0.5


def test_daily_pv_uv(frames):
    got = [(str(r["day"]), r["pv"], r["uv"]) for r in metrics.daily_pv_uv(frames["cleaned"]).collect()]
    assert got == [("2017-11-25", 2, 1), ("2017-11-29", 0, 2), ("2017-11-30", 0, 1), ("2017-12-03", 0, 1)]


def test_scores(frames):
    rf = scoring.recency_frequency(frames["enriched"], DEFAULT_WINDOW)
    got = {r["user_id"]: tuple(r)[1:] for r in scoring.rf_scores(rf).collect()}
    assert got == {"u1": (1, 1, 5, 2, 1, 5, 10), "u2": (5, 2, 4, 1, 2, 4, 8)}


def test_quintile_scores(frames):
    rf = scoring.recency_frequency(frames["enriched"], DEFAULT_WINDOW)
    got = {r["user_id"]: (r["R_score"], r["F_score"]) for r in scoring.rf_quintile_scores(rf).collect()}
    assert got == {"u1": (5, 5), "u2": (3, 3)}


def test_profile_has_buyers_only(frames):
    rf = scoring.recency_frequency(frames["enriched"], DEFAULT_WINDOW)
    uc = metrics.user_behavior_counts(frames["cleaned"])
    profile = scoring.user_profile(uc, scoring.rf_scores(rf))
    assert sorted(r["user_id"] for r in profile.collect()) == ["u1", "u2"]
    everyone = scoring.user_profile(uc, scoring.rf_scores(rf), "left")
    u3 = everyone.where("user_id = 'u3'").first()
    assert u3["fav"] == 1 and u3["score"] is None


def test_buy_can_exceed_frequency(frames):
    """u1 bought in an unknown category: counted in buy, not in F."""
    rf = scoring.recency_frequency(frames["enriched"], DEFAULT_WINDOW)
    uc = metrics.user_behavior_counts(frames["cleaned"])
    row = scoring.user_profile(uc, scoring.rf_scores(rf)).where("user_id = 'u1'").first()
    assert (row["buy"], row["F"]) == (3, 2)


def test_quality_report_accounts_for_every_row(frames):
    got = {r["reason"]: r["rows"] for r in cleaning.quality_report(frames["raw"]).collect()}
    assert got == {"kept": 9, "duplicate": 1, "incomplete": 2, "bad_timestamp": 1, "out_of_window": 2}


def test_quarantine_from_groups_restores_repeats(spark):
    # Made-up raw rows: one rejected row three times, one valid row.
    raw = spark.createDataFrame(
        [("u", "i", "c", "pv", "x")] * 3 + [("u", "i", "c", "pv", "1511568000")],
        "user_id string, item_id string, category_id string, behavior_type string, behavior_timestamp string")
    groups = cleaning.grouped_classification(raw)
    rows = cleaning.quarantine_from_groups(groups).collect()
    assert len(rows) == 3 and {r["reason"] for r in rows} == {"bad_timestamp"}


def test_audits(frames):
    days = [str(r["day"]) for r in cleaning.distinct_days(frames["raw"]).collect()]
    assert days == ["2017-11-24", "2017-11-25", "2017-11-29", "2017-11-30", "2017-12-03", "2017-12-04"]
    types = {r[0] for r in cleaning.distinct_behavior_types(frames["cleaned"]).collect()}
    assert types == {"pv", "buy", "cart", "share", "fav"}


def test_leading_zeros_are_the_same_second(spark):
    # Made-up rows: the same second written with and without leading zeros.
    raw = spark.createDataFrame([("u", "i", "c", "pv", "1512000000"), ("u", "i", "c", "pv", "001512000000"),
                                 ("u", "i", "c", "pv", " 1512000000")],
                                "user_id string, item_id string, category_id string, behavior_type string, "
                                "behavior_timestamp string")
    assert cleaning.clean_behavior(raw).count() == 1


@pytest.mark.parametrize("text", ["1.512e9", "1512000000.5", "15120 00000", "١٥١٢٠٠٠٠٠٠",
                                  "99999999999999999999", "oops", ""])
def test_junk_epochs_are_rejected(spark, text):
    from lambdacart.functions.epoch import parse_epoch
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_epoch("t")).first()[0] is None


def test_top_items_and_top_buyers_break_ties_by_key(frames):
    top = topk.top_items_per_category(frames["enriched"], 10).collect()
    assert [(r["category_desc"], r["rank"], r["item_id"], r["buys"]) for r in top] in (
        [("Books", 1, "i2", 2), ("Home, Garden", 1, "i1", 1)],
        [("Home, Garden", 1, "i1", 1), ("Books", 1, "i2", 2)])
    buyers = topk.top_buyers(metrics.user_behavior_counts(frames["cleaned"]), 2).collect()
    assert [r["user_id"] for r in buyers] == ["u1", "u2"]


def test_category_map_keeps_greatest_name(spark):
    # Made-up category rows: a code named twice, an empty name, a null code.
    cat = spark.createDataFrame([("a", "Toys"), ("a", "toys"), ("b", ""), (None, "X"), ("c", "Books")],
                                "code string, name string")
    got = {r[0]: r[1] for r in cat_ops.category_map(cat).collect()}
    assert got == {"a": "toys", "c": "Books"}
    conflicts = cat_ops.code_conflicts(cat).collect()
    assert [(r["code"], list(r["names"]), r["chosen"]) for r in conflicts] == [("a", ["Toys", "toys"], "toys")]


def test_cleaning_is_idempotent(frames):
    once = frames["cleaned"]
    again = cleaning.clean_behavior(
        once.select("user_id", "item_id", "category_id", "behavior_type",
                    F.col("behavior_timestamp").cast("string").alias("behavior_timestamp")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_cleaned_rows_of_a_user_are_in_few_tasks(spark):
    # Made-up rows: one user with 2,000 views, each written twice.
    raw = spark.createDataFrame([("u", str(i % 2000), "c", "pv", "1512000000") for i in range(4000)],
                                "user_id string, item_id string, category_id string, behavior_type string, "
                                "behavior_timestamp string")
    changed = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        for rows in (cleaning.clean_behavior(raw, by_user=True), cleaning.grouped_classification(raw)):
            by_task = rows.groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in by_task) == 2000
            assert 1 < len(by_task) <= cleaning.USER_SHARES
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
