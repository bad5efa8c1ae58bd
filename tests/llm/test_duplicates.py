"""Near-duplicates and repeated passages against brute force."""

import re

import pytest
from pyspark.sql import functions as F

from lambdacart.llm import near_dedup, substring_dedup
from lambdacart.llm.graph import connected_components
from tests.llm import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, k):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(sets, percent):
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {d: root(d) for d in sets}


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_equal_brute_force(spark, k):
    docs = corpus.frame(spark, corpus.rows(seed=k, n=200))
    sets = {r.doc_id: shingles(r.text, k) for r in docs.collect()}
    want = components(sets, 80)
    assert len(set(want.values())) < len(want) - 20
    got = near_dedup.near_duplicates(docs, k, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in got)


def test_partners_among_texts_of_one_template(spark):
    # Partners share 905 of 1103 words (0.82), all others 880 of 1128 (0.78).
    rows = [(i, " ".join([f"all{k}" for k in range(880)] + [f"pair{i // 2}-{k}" for k in range(25)]
                         + [f"own{i}-{k}" for k in range(99)]), "en", "s", 1) for i in range(300)]
    got = near_dedup.near_duplicates(corpus.frame(spark, rows), 1, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_keeping_one_of_each(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(i, text, "en", "s", 1) for i in range(300)] + [(None, text, "en", "s", 1), (None, "alone", "en", "s", 1),
                                                            (900, None, "en", "s", 1), (901, "", "en", "s", 1)]
    docs = corpus.frame(spark, rows).withColumn("text_key", F.lit("mine")).withColumn("node", F.lit(1))
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(0, text), (None, "alone"), (900, None), (901, "")}
    assert near_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (130, 129)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}


def without_repeats(texts, n):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        covered = set()
        for i in range(len(words) - n + 1):
            run = tuple(words[i:i + n])
            if run in seen:
                covered.update(range(i, i + n))
            seen.add(run)
        out[doc_id] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    return out


@pytest.mark.parametrize("n", [5, 20])
def test_repeats_equal_brute_force(spark, n):
    docs = corpus.frame(spark, corpus.rows(seed=n, n=200))
    want = without_repeats({r.doc_id: r.text for r in docs.collect()}, n)
    assert sum(r for _, r, _ in want.values()) > 1000
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs, n).collect()}
    assert got == want


def test_repeats_of_odd_tables(spark):
    assert substring_dedup.remove_repeats(corpus.frame(spark, [])).count() == 0
    rows = [(None, "a b c d e f", None, None, None), (1, "a b c d e f g", None, None, None)]
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(corpus.frame(spark, rows), 4).collect()}
    assert got == {None: "a b c d e f", 1: "g"}
