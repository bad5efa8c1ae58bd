"""Store cells, snapshots, lookups and message encoding."""

import datetime as dt
import json

from pyspark.sql import functions as F

from lambdacart.functions.messages import encode_message
from lambdacart.operators import live, serving, submissions
from lambdacart.schemas import SERVING_CELL
from tests.fixtures import live_messages

T0 = dt.datetime(2017, 12, 3, 21, 0, 0)


def cells(spark, rows):
    return spark.createDataFrame([(t, k, c, T0 + dt.timedelta(seconds=s), bytes.fromhex(v))
                                  for t, k, c, s, v in rows], SERVING_CELL)


def test_golden_cells_decode(spark):
    df = cells(spark, [
        ("category_behavior_sum", "Books", "behaviorSum:pv", 0, "0000000000916531"),
        ("category_behavior_sum", "Books", "behaviorSum:fav", 0, "0000000000046007"),
        ("category_behavior_sum", "Books", "behaviorSum:cart", 0, "000000000008CEAA"),
        ("category_behavior_sum", "Books", "behaviorSum:buy", 0, "00000000000320FA"),
        ("user_behavior_count_score", "100", "info:pv", 0, "0000000000000048"),
        ("user_behavior_count_score", "100", "info:R", 0, "36"),
        ("user_behavior_count_score", "100", "info:F_rank", 0, "3831"),
    ])
    got = {r["row_key"]: r for r in serving.cells_to_rows(df).collect()}
    assert (got["Books"]["pv"], got["Books"]["fav"], got["Books"]["cart"], got["Books"]["buy"]) == (
        9528625, 286727, 577194, 205050)
    assert got["Books"]["R"] is None
    assert (got["100"]["pv"], got["100"]["R"], got["100"]["F_rank"]) == (72, 6, 81)


def test_latest_version_and_bad_values(spark):
    # Made-up cells: two versions of one cell, a short counter, a text with a
    # trailing byte, a negative text value, a negative counter and a stray column.
    df = cells(spark, [
        ("user_behavior_count_score", "7", "info:pv", 0, "0000000000000001"),
        ("user_behavior_count_score", "7", "info:pv", 5, "0000000000000002"),
        ("user_behavior_count_score", "7", "info:buy", 0, "0002"),
        ("user_behavior_count_score", "7", "info:score", 0, "3820"),
        ("user_behavior_count_score", "7", "info:R", 0, "2D33"),
        ("user_behavior_count_score", "7", "info:fav", 0, "FFFFFFFFFFFFFFFF"),
        ("user_behavior_count_score", "8", "info:note", 0, "6869"),
    ])
    got = {r["row_key"]: r for r in serving.cells_to_rows(df).collect()}
    r = got["7"]
    assert (r["pv"], r["buy"], r["score"], r["R"], r["fav"]) == (2, None, None, -3, -1)
    assert set(got) == {"7", "8"} and got["8"]["pv"] is None


def test_rows_to_cells_round_trip(spark):
    # Made-up profile rows: a scored buyer and a user with null scores.
    profile = spark.createDataFrame(
        [("u1", 1, 2, 0, 3, 1, 1, 5, 2, 1, 5, 10), ("u2", 0, 0, 0, 1, None, None, None, None, None, None, None)],
        "user_id string, pv bigint, fav bigint, cart bigint, buy bigint, R int, R_rank int, R_score int, "
        "F bigint, F_rank int, F_score int, score int")
    out = serving.rows_to_cells(profile, serving.USER_TABLE)
    assert out.where("row_key = 'u2'").count() == 4
    decoded = serving.decoded_snapshot(out.withColumn("cell_time", F.lit(T0)), serving.USER_TABLE)
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, profile.collect()))


def test_publish_keyed_keeps_other_keys(spark):
    prev = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v bigint")
    got = {r["k"]: (r["v"], r["origin"]) for r in serving.publish_keyed(new, "k", prev, origin=True).collect()}
    assert got == {"a": (1, "previous"), "b": (20, "new"), "c": (30, "new")}


def test_routes_and_display(spark):
    # Made-up lookup requests and serving rows.
    req = spark.createDataFrame([(1, "Books", "u1"), (2, "", "u1"), (3, None, ""), (4, "Nope", None)],
                                "request_id long, category string, user_id string")
    cat_view = spark.createDataFrame([("Books", 5, 0, 1, 2)],
                                     "category_desc string, pv bigint, fav bigint, cart bigint, buy bigint")
    user_view = spark.createDataFrame(
        [("u1", 1, 0, 0, 1, 3, 2, 4, 1, 3, 3, 7)],
        "user_id string, pv bigint, fav bigint, cart bigint, buy bigint, R int, R_rank int, R_score int, "
        "F bigint, F_rank int, F_score int, score int")
    ans = {r["request_id"]: r for r in serving.answer_search_requests(req, cat_view, user_view).collect()}
    assert (ans[1]["route"], ans[1]["pv"], ans[1]["score"]) == ("category", 5, None)
    assert (ans[2]["route"], ans[2]["lookup_key"], ans[2]["score"]) == ("user", "u1", 7)
    assert (ans[3]["route"], ans[3]["lookup_key"], ans[3]["pv"]) == ("none", None, None)
    assert (ans[4]["route"], ans[4]["pv"]) == ("category", None)
    fmt = {r["request_id"]: r for r in serving.format_report(
        serving.answer_search_requests(req, cat_view, user_view)).collect()}
    assert (fmt[1]["pv"], fmt[1]["fav"], fmt[1]["R"]) == ("5", " - ", "")


def test_submissions_round_trip_through_messages(spark):
    # Made-up form submissions, including odd checkbox text and an escaped id.
    subs = spark.createDataFrame(
        [(1, 'u"1\\', "i1", "c1", "on", None, "0", ""), (2, "", "i1", "c1", "on", None, None, None),
         (3, " ", "i1", "c1", None, "false", None, None)],
        "submission_id long, user_id string, item_id string, category_id string, "
        "pv string, fav string, cart string, buy string")
    records = submissions.normalize_submissions(subs)
    got = {r["submission_id"]: tuple(r)[1:] for r in records.collect()}
    assert got == {1: ('u"1\\', "i1", "c1", True, False, True, False), 3: (" ", "i1", "c1", False, True, False, False)}
    msgs = submissions.encode_events(records)
    first = msgs.where("submission_id = 1").first()["value"]
    assert first == json.dumps({"user_id": 'u"1\\', "item_id": "i1", "category_id": "c1", "pv_val": True,
                                "fav_val": False, "cart_val": True, "buy_val": False}, separators=(",", ":"))
    topic = live_messages(spark, [r["value"] for r in msgs.orderBy("submission_id").collect()])
    parsed = live.parse_events(topic).collect()
    assert [tuple(r)[3:11] for r in parsed] == [v + ("ok",) for _, v in sorted(got.items())]


def test_golden_message(spark):
    rec = spark.createDataFrame([("111", "111", "1000858", True, False, False, False)],
                                "user_id string, item_id string, category_id string, pv_val boolean, "
                                "fav_val boolean, cart_val boolean, buy_val boolean")
    value = rec.select(encode_message()).first()[0]
    assert value == ('{"user_id":"111","item_id":"111","category_id":"1000858","pv_val":true,'
                     '"fav_val":false,"cart_val":false,"buy_val":false}')


def test_single_key_lookups(spark):
    # Made-up serving rows.
    view = spark.createDataFrame([("Books", 5, 0, 1, 2), ("Toys", 1, 1, 1, 1)],
                                 "category_desc string, pv bigint, fav bigint, cart bigint, buy bigint")
    assert [tuple(r) for r in serving.lookup_category(view, "Books").collect()] == [("Books", 5, 0, 1, 2)]
    assert serving.lookup_category(view, "books").count() == 0
