"""Scores, fingerprints, boilerplate and leaks on small made-up texts with known answers."""

import math
import random
import re
import statistics
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lambdacart.llm import decontamination, fingerprints, language, line_dedup, lm_scoring, toxicity
from tests.llm import corpus


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words, bad = corpus.sentence(rng, 60), i % 4 == 0
        if bad:
            words[rng.randrange(60)] = "idiot!"
        rows.append((i, " ".join(words), "en", int(bad)))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", None, None)],
                                 "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"), docs.select("doc_id", "toxic"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(score) == 402 and sum((score[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 95
    assert score[900] == score[901] < 0.5


def test_toxicity_learns_from_every_label(spark, monkeypatch):
    """A word that only very few, very long or late texts show is learned too, by any number of tasks."""
    monkeypatch.setattr(toxicity, "TEXTS_PER_TASK", 100)
    rng = random.Random(4)
    rows = [(i, " ".join(corpus.sentence(rng, 20) + ["moron"] * (i % 4 == 0)), "en", int(i % 4 == 0)) for i in range(400)]
    # Made-up insult in texts of more than 200,000 characters.
    rows += [(400 + i, "fool " + "the and " * 26_000, "en", 1) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "the fool and"), (2, "the and"), (3, "and the moron")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert score[1] > score[2] and score[3] >= 0.5 > score[2]


def test_languages(spark):
    docs = corpus.frame(spark)
    found = language.identify_language(docs, language.fit_dictionaries(docs))
    rows = {r.doc_id: r for r in found.collect()}
    long = [r for r in docs.collect() if r.text and len(r.text.split()) >= 30 and r.doc_id < 120]
    right = [rows[r.doc_id].nearest == ("de" if "sch" in r.text or "keit" in r.text else "en") for r in long]
    assert sum(right) >= 0.95 * len(right)
    assert rows[121].nearest == rows[127].nearest == "und"


def test_word_baseline_is_exact(spark):
    docs = corpus.frame(spark)
    training = docs.where("doc_id % 3 != 0")
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"] for r in docs.collect()}
    counts = Counter(w for d, words in tokens.items() if d % 3 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    rows = lm_scoring.score_documents(docs, training).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)


def weighted_similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / (a | b).total()


def fingerprint_likeness(spark, pairs) -> list[float]:
    docs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id long, a string, b string")
    made = fingerprints.fingerprints(docs, ["id"], ["a", "b"]).withColumn("near", fingerprints.likeness("a", "b"))
    rows = made.orderBy("id").collect()
    assert len(rows) == len(pairs) and {len(f) for r in rows for f in (r.a, r.b)} == {256}
    return [r.near for r in rows]


def test_fingerprints_agree_as_often_as_texts_are_alike(spark):
    """Over many pairs, mean and spread are those of 64 independent samples, also where one word holds most of a text."""
    def texts(i: int, often: int, shared: int, own: int) -> tuple[str, str]:
        common = ["the"] * often + [f"s{i}x{j}" for j in range(shared)]
        return tuple(" ".join(common + [f"{side}{i}x{j}" for j in range(own)]) for side in "ab")
    for shape in ((0, 90, 15), (200, 0, 100), (40, 10, 100)):
        pairs = [texts(i, *shape) for i in range(300)]
        near, want = fingerprint_likeness(spark, pairs), weighted_similarity(*pairs[0])
        # "the" has the same draws in all texts, so its pairs are not independent.
        assert abs(statistics.mean(near) - want) < (0.15 if shape[0] else 0.015)
        assert statistics.stdev(near) < 1.25 * math.sqrt(want * (1 - want) / 64)


def test_fingerprints_of_odd_texts(spark):
    long = " ".join(f"w{i % 30000}" for i in range(90000))
    near = fingerprint_likeness(spark, [("b a\tb", " a b  b\n"), ("a b", "c d"), (None, " "), (long, long + " w1"), ("a", "a a")])
    assert near[0] == near[2] == 1 and near[1] < 0.1 and near[3] > 0.95 and 0.25 < near[4] < 0.75


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\n  Terms apply. \nrare", None, f"s{i}", 0) for i in range(12)]
    rows += [(20, "few\nrare", None, None, 0), (21, None, None, "s1", 0)] + [(30 + i, "few", None, f"s{i}", 0) for i in range(9)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(corpus.frame(spark, rows), "source", 10).collect()}
    assert got == {**{i: f"own {i}" for i in range(12)}, 20: "few", 21: None, **{30 + i: "few" for i in range(9)}}


def test_boilerplate_with_clashing_columns(spark):
    rows = [(i, "Terms apply.\nown", None, f"s{i}", 0) for i in range(12)]
    docs = corpus.frame(spark, rows).selectExpr("*", *(f"'mine' as {c}" for c in ("cleaned", "removed", "cuts", "key", "row")))
    got = line_dedup.remove_boilerplate(docs, "source", 10)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert {tuple(r)[1:2] + tuple(r)[5:] for r in got.select(*got.columns).collect()} == {("", "mine", "mine", "mine", "mine", "mine", 2)}


def test_models_without_anything_to_learn_from(spark):
    docs = corpus.frame(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    found = language.identify_language(docs, language.fit_dictionaries(docs.limit(0)))
    assert {r.nearest for r in found.collect()} == {"und"} and found.count() == docs.count()


def test_leaks_with_other_numbers(spark):
    item = "A train leaves Rome at 9 and drives 120 km before it stops, then goes on for 120 km and rests"
    benchmark = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    rows = [(1, "Intro. " + item + " End."), (2, item.replace("120", "75")), (3, item.replace("120", "75", 1)),
            (4, "A train leaves the station and nobody knows where it goes today"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_documents(docs, benchmark).collect()} == {(1, 5), (2, 5)}
    assert {r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()} == {3, 4, 8}


def leaks(spark, item, texts):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontamination.leaked_documents(docs, benchmark).collect()}


def test_leaks_with_other_names_at_sentence_starts(spark):
    # Made-up question.
    item = ("Anna has 3 apples. Ben gives her 4 more apples. Anna then eats 2 apples. "
            "How many apples are left for her to share")
    other = item.replace("Anna", "Mary").replace("Ben", "Tom").replace("3", "5").replace("4", "9")
    assert leaks(spark, item, [other, item.lower(), "Well, " + item[0].lower() + item[1:], "Anna has many pears"]) == {0, 1, 2}


def test_leaks_despite_punctuation_and_numbers_in_two_roles(spark):
    # Made-up questions.
    item = "On the way home from school Tim met Anna and gave 2 apples to Anna because in 2 days he leaves"
    texts = [item.replace("to Anna", "to Anna,"), item.replace("2 apples", "3 apples").replace("2 days", "5 days")]
    assert leaks(spark, item, texts) == {0, 1}


def test_leaks_of_excerpts_and_light_edits(spark):
    # Made-up words.
    long = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    assert leaks(spark, " ".join(long), [" ".join(long[9:41]), " ".join(long[9:20])]) == {0}
    short = long[:22]
    texts = [" ".join(short[:10] + between + short[11:]) for between in (["edited"], [], ["twice", "edited"])]
    assert leaks(spark, " ".join(short), texts) == {0, 1, 2}


def test_lists_of_numbers_and_names(spark):
    # Made-up lists.
    numbers = " ".join(map(str, range(50)))
    others = " ".join(str(7 * i) for i in range(20_000))
    assert leaks(spark, numbers, [others, f"See: {numbers}.", numbers.replace("20 ", "20, "), "1 " * 60]) == {1, 2}
    names = "Anna Ben Carl Dora Emil Fritz Gerda Hans Ida Jan"
    assert leaks(spark, names, ["Karl Lena Max Nora Otto Paul Rita Sven Tina Udo", names]) == {1}


def test_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch):
    docs = corpus.frame(spark)
    training = docs.where("doc_id % 3 != 0")
    want = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, training).collect()}
    monkeypatch.setattr(lm_scoring, "MAX_NODES", 60)
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, training).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[d], want[d], rel_tol=1e-5) for d in want)


def test_arrays_of_all_tasks_are_added_up_in_small_rows(spark):
    size = 2 * toxicity.SLICE + 5

    def ones(batches):
        return np.full(size, sum(len(b) for b in batches), dtype=np.float64)
    total = toxicity._summed(spark.range(0, 30, 1, 3), ones)
    assert len(total) == size and (total == 30).all()
    # JVMs keep arrays of half a megabyte and more apart, each in whole megabytes.
    assert toxicity.SLICE * total.itemsize < 1 << 18
