"""Properties that hold whatever the input: batch boundaries and replays do not
change live totals, and frequency never exceeds the buy counter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lambdacart.operators import category as cat_ops
from lambdacart.streaming import speed_layer
from lambdacart.streaming.store import LiveStore, live_totals
from lambdacart.plans import queries
from tests.compare import data_dir
from tests.fixtures import LIVE_JSONL, live_messages

# The fixture's category file, as rows.
CATEGORIES = [("c1", "Books"), ("c2", "Books"), ("c3", "Home, Garden")]

EXPECTED = {("category", "Books"): (2, 0, 0, 2), ("category", "Home, Garden"): (0, 0, 1, 0),
            ("user", "u1"): (2, 0, 0, 2), ("user", "u3"): (0, 0, 1, 0)}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(min_value=1, max_value=len(LIVE_JSONL) - 1), max_size=3, unique=True),
       replays=st.lists(st.integers(min_value=0, max_value=len(LIVE_JSONL) - 1), max_size=3))
def test_totals_do_not_depend_on_batches(spark, tmp_path_factory, cuts, replays):
    cmap = cat_ops.category_map(spark.createDataFrame(CATEGORIES, "code string, name string"))
    msgs = live_messages(spark)
    store = LiveStore(str(tmp_path_factory.mktemp("store")))
    bounds = [0] + sorted(cuts) + [len(LIVE_JSONL)]
    batches = [msgs.where(F.col("msg_offset").between(lo, hi - 1)) for lo, hi in zip(bounds, bounds[1:])]
    if replays:
        batches.append(msgs.where(F.col("msg_offset").isin(replays)))
    for i, b in enumerate(batches):
        speed_layer.process_batch(b, i, store, cmap)
    got = {(r["scope"], r["key"]): tuple(r)[2:] for r in live_totals(spark, store).collect()}
    assert got == EXPECTED


def test_frequency_never_exceeds_buys(spark):
    profile = queries.build_user_profile(spark, data_dir("sf0.01"))
    assert profile.where(F.col("F") > F.col("buy")).count() == 0
    assert profile.where(F.col("F") < F.col("buy")).count() > 0
