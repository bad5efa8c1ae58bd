"""Money scores and category pairs on small made-up tables with known answers."""

import datetime as dt
from itertools import combinations

from lambdacart.operators import affinity, prices
from lambdacart.schemas import ITEM_PRICE

START = 1512000000  # 2017-11-30 00:00:00 UTC


def at(second, micros=0):
    return dt.datetime.fromtimestamp(START + second, dt.timezone.utc).replace(microsecond=micros)


def buys(spark, rows):
    return spark.createDataFrame([(u, i, c, "buy", START + s) for u, i, c, s in rows] + [("u0", "i1", "a", "pv", START)],
                                 "user_id string, item_id string, category_desc string, behavior_type string, behavior_timestamp long")


def test_money_uses_the_price_in_force(spark):
    price_list = spark.createDataFrame([
        (1, "i1", at(100), 500), (2, "i1", at(200), 700), (3, "i1", at(200), 650),  # a correction
        (4, "i1", at(300), None), (5, "i1", at(400, 1), 900), (6, None, at(0), 1), (7, "i2", at(0), 20)], ITEM_PRICE)
    cases = {"early": 99, "first": 100, "before": 199, "corrected": 200, "unpriced": 300, "fraction": 400, "late": 401}
    log = buys(spark, [(u, "i1", "a", s) for u, s in cases.items()] + [("none", "i9", "a", 0), ("late", "i2", "a", 5)])
    got = {r.user_id: r for r in prices.rfm_scores(log, price_list).collect()}
    assert {u: r.M for u, r in got.items()} == {"early": 0, "first": 500, "before": 500, "corrected": 650, "unpriced": 650,
                                                "fraction": 650, "late": 920, "none": 0}
    assert {u: (r.M_rank, r.M_score) for u, r in got.items()} == {
        "late": (1, 5), "corrected": (2, 4), "unpriced": (2, 4), "fraction": (2, 4), "first": (3, 3), "before": (3, 3),
        "early": (4, 2), "none": (4, 2)}
    assert got["late"].F == 2 and got["late"].score == 5 + 5 + 5 and got["none"].score == 5 + 4 + 2
    assert prices.rfm_scores(log, price_list.limit(0)).where("M != 0").count() == 0


def test_affinity_equals_brute_force(spark):
    names = [f"n{i:02}" for i in range(40)]
    rows = [("everything", "i", n, 0) for n in names] + [(f"u{k}", "i", names[k * j % 40], j) for k in range(60) for j in range(k % 5)]
    baskets = {}
    for user, _, name, _ in rows:
        baskets.setdefault(user, set()).add(name)
    want = {}
    for a, b in combinations(names, 2):
        has_a, has_b = ({u for u, s in baskets.items() if n in s} for n in (a, b))
        want[a, b] = (len(has_a), len(has_b), len(has_a & has_b), len(has_a & has_b) * len(baskets) / len(has_a) / len(has_b))
    got = affinity.category_affinity(affinity.bought_categories(buys(spark, rows * 2))).collect()
    assert len(got) == 780
    assert all(abs(r.lift - want[r.category_a, r.category_b][3]) < 1e-9 for r in got)
    assert all((r.buyers_a, r.buyers_b, r.buyers_both) == want[r.category_a, r.category_b][:3] for r in got)
