"""Published serving tables and the live store through a day's hand-over."""

import datetime as dt

import pytest

from lambdacart.plans import service
from lambdacart.plans.context import Context
from lambdacart.schemas import COUNTERS, LIVE_MESSAGE, SEARCH_REQUEST
from lambdacart.streaming import speed_layer
from lambdacart.streaming.store import LiveStore, live_totals
from tests import fixtures

DAY = dt.date(2017, 12, 5)


@pytest.fixture
def shop(spark, tmp_path):
    fixtures.write(tmp_path, "behavior_log.csv", fixtures.BEHAVIOR_CSV)
    fixtures.write(tmp_path, "category.csv", fixtures.CATEGORY_CSV)
    return Context(spark, str(tmp_path), input_format="csv"), str(tmp_path / "service"), LiveStore(str(tmp_path / "live"))


def apply(ctx, live, batch_id, events):
    """One micro-batch of made-up events (user, flag, time)."""
    rows = [(100 * batch_id + i, 0, dt.datetime.fromisoformat(time), None,
             f'{{"user_id":"{user}","item_id":"i1","category_id":"c1","{flag}_val":true}}') for i, (user, flag, time) in enumerate(events)]
    speed_layer.process_batch(ctx.spark.createDataFrame(rows, LIVE_MESSAGE), batch_id, live, ctx.category_map)


def answers(ctx, root, live):
    requests = [(1, None, "Books", None), (2, None, None, "u1"), (3, None, None, "u3"), (4, None, None, "nobody")]
    found = service.answer_requests(ctx.spark, root, live, ctx.spark.createDataFrame(requests, SEARCH_REQUEST)).collect()
    return {r.lookup_key: tuple(r[c] for c in COUNTERS) for r in found}


def test_each_event_counts_once_through_hand_overs(spark, shop):
    ctx, root, live = shop
    service.publish_batch(ctx, root)
    apply(ctx, live, 0, [("u1", "buy", "2017-12-04 10:00:00"), ("u3", "buy", "2017-12-04 11:00:00"), ("u1", "pv", "2017-12-05 00:00:00")])
    before = answers(ctx, root, live)
    # u1 has 2 views, 3 buys in the log; Books gets every event.
    assert before == {"Books": (3, 1, 0, 4), "u1": (3, 0, 0, 4), "u3": (0, 0, 0, 1), "nobody": (None,) * 4}

    absorbed = service.absorb_days(spark, root, live, DAY)
    buyers = {r.user_id: r for r in absorbed.buyers.collect()}
    assert (buyers["u1"].R, buyers["u1"].F, buyers["u3"].R, buyers["u3"].F, buyers["u3"].fav) == (1, 3, 1, 1, 1)
    left = {(r.scope, r.key): r.pv for r in live_totals(spark, live, absorbed.handed_over).collect()}
    assert left == {("category", "Books"): 1, ("user", "u1"): 1}
    # A user who bought for the first time now has a profile, so their older counters show as well.
    after = {**before, "u3": (0, 1, 0, 1)}
    assert answers(ctx, root, live) == after

    again = service.absorb_days(spark, root, live, DAY)
    assert sorted(map(tuple, again.users.collect())) == sorted(map(tuple, absorbed.users.collect()))
    # A message of the absorbed day that comes late is live until the next hand-over, also after compaction.
    apply(ctx, live, 1, [("u1", "cart", "2017-12-04 23:59:59")])
    late = {**after, "Books": (3, 1, 1, 4), "u1": (3, 0, 1, 4)}
    assert answers(ctx, root, live) == late
    speed_layer.compact_deltas(spark, live)
    assert answers(ctx, root, live) == late
    service.absorb_days(spark, root, live, DAY)
    assert answers(ctx, root, live) == late


def test_second_refresh_keeps_all_increments(spark, shop):
    ctx, root, live = shop
    service.publish_batch(ctx, root)
    apply(ctx, live, 0, [("u1", "fav", "2017-12-04 10:00:00"), ("u1", "fav", "2017-12-05 10:00:00")])
    before = answers(ctx, root, live)
    service.absorb_days(spark, root, live, DAY)
    service.publish_batch(ctx, root)  # from the log alone: the absorbed event is live again
    assert answers(ctx, root, live) == before
    service.publish_batch(ctx, root, live, DAY)  # as if the log held the event's day
    assert answers(ctx, root, live)["u1"][1] == before["u1"][1] - 1


def test_a_broken_off_hand_over_changes_nothing(spark, shop, monkeypatch):
    ctx, root, live = shop
    service.publish_batch(ctx, root)
    apply(ctx, live, 0, [("u1", "buy", "2017-12-04 10:00:00")])
    before = answers(ctx, root, live)

    def fail(*_):
        raise OSError("made up for the test")
    monkeypatch.setattr(service, "_publish", fail)
    with pytest.raises(OSError):
        service.absorb_days(spark, root, live, DAY)
    assert answers(ctx, root, live) == before


def test_absorbing_needs_published_tables(spark, shop):
    _, root, live = shop
    with pytest.raises(ValueError):
        service.absorb_days(spark, root, live, DAY)
