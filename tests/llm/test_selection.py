"""Sharding and mixing against their laws."""

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lambdacart.llm import mixing, sharding
from tests.llm import corpus


@pytest.mark.parametrize("n_shards", [1, 4, 9])
def test_shards_are_contiguous_and_even(spark, n_shards):
    docs = corpus.frame(spark)
    got = sharding.shard_by_bytes(docs, n_shards).orderBy("doc_id").collect()
    want = {r.doc_id: r for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted(want)
    assert all(r.text == want[r.doc_id].text and r.size == len((r.text or "").encode()) + 1 for r in got)
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for shard in range(n_shards):
        rows = [r for r in got if r.shard == shard]
        assert abs(sum(r.size for r in rows) - total / n_shards) <= largest
        assert [r.slot for r in rows] == list(range(len(rows)))


def test_shards_of_odd_tables(spark):
    empty = corpus.frame(spark, [])
    assert sharding.shard_by_bytes(empty, 4).count() == 0
    same = [(None, "a a", "en", "s", 3)] * 40 + [(7, None, None, None, None)]
    clash = corpus.frame(spark, same).withColumn("shard", F.lit("old")).withColumn("part", F.lit("mine"))
    got = sharding.shard_by_bytes(clash, 4).collect()
    assert len(got) == 41 and {r.shard for r in got} == {0, 1, 2, 3} and {r.part for r in got} == {"mine"}


def targets_by_hand(sizes, weights, share, limit):
    """Deal by weight, cap, and deal what is over again until nothing is."""
    target = dict.fromkeys(sizes, 0.0)
    left, open_sources = share * sum(sizes.values()), set(sizes)
    while open_sources and left > 1e-6:
        total = sum(weights[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weights[s] / total
        left = sum(max(0, target[s] - limit * sizes[s]) for s in open_sources)
        for s in list(open_sources):
            if target[s] >= limit * sizes[s]:
                target[s] = limit * sizes[s]
                open_sources.remove(s)
    return target


def test_mix_meets_its_targets(spark):
    docs = corpus.frame(spark)
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [3, 1, 2]), 1.5, 2).collect()
    assert len(mixed) == docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = targets_by_hand(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(named)}, 1.5, 2)
    for r in mixed:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], rel_tol=1e-9)
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(3), mixing.cyclic_weights(docs, [3, 1, 2]), 1.5, 2).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in mixed)


def test_larger_budget_takes_the_same_documents_and_more(spark):
    docs = corpus.frame(spark)
    weights = mixing.cyclic_weights(docs, [1])
    small, large = ({r.doc_id: r.copies for r in mixing.mix_sources(docs, weights, share, 1).collect()}
                    for share in (0.3, 0.6))
    assert all(large[d] >= small[d] for d in small) and sum(large.values()) > sum(small.values())


def test_copies_keep_all_columns(spark):
    docs = corpus.frame(spark).withColumn("hash", F.lit("mine")).withColumn("target", F.lit(1))
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [3, 1, 2]), 1.5, 2)
    out = mixing.take_copies(mixed, ["doc_id", "text", "hash"])
    assert out.columns == ["doc_id", "text", "hash"]
    assert out.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0), mixing.cyclic_weights(docs, [1])).count() == 0
