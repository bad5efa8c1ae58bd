"""Text fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. In a sample, a word of weight w draws r
and c from the Gamma(2, 1) distribution and b from 0 to 1, all fixed by the word and the
sample. It takes the step t = floor(ln w / r + b) and gets the rank ln c - r (t - b + 1).
The word of the least rank is sampled, and the fingerprint notes a code of the word and
its step. Two texts agree in a sample with a probability equal to the sum of the lesser
weights over the sum of the greater ones.

Every sample is drawn over all words of the text. The least rank of a text of n words is the
logarithm of an exponential variable of mean 1/n, so it exceeds ln(REACH / n) with a
probability of e^-REACH, less than once in 10^20 samples. Greater ranks are left out before
the words of a text are compared. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import WHITE_SPACE

SAMPLES = 64
REACH = 48.0
CODE_DIGITS = 4


def _ranked(words: DataFrame, keep: list[str], n: int) -> DataFrame:
    """``keep``, ``place`` in the fingerprint and ``ranked0`` to ``ranked{n-1}`` for each word and
    sample: the word's rank in each of n texts, and in the last 16 bits its code. The
    texts' logarithms of the word's count are in ``weight0`` and on, null where it is missing,
    and the greatest rank to look at in ``bound0`` and on. ``reach`` is the greatest product of
    a count and e^bound."""
    def uniform(shift: int) -> Column:  # 13 bits of the hash, never 0
        return (F.shiftrightunsigned("h", shift).bitwiseAND(8191) + 0.5) / 8192.0

    # A row for each sample, and a projection for each step: short code that the JVM compiles.
    weights = [f"{c}{i}" for c in ("weight", "bound") for i in range(n)]
    samples = words.select(*keep, "word", "reach", *weights, F.explode(F.array(*map(F.lit, range(SAMPLES)))).alias("place"))
    drawn = samples.select(*keep, *weights, "reach", "place", F.xxhash64("word", "place").alias("h"))
    drawn = drawn.select("*", (uniform(0) * uniform(13)).alias("u"), (uniform(26) * uniform(39)).alias("v"))
    # With r = -ln u and c = -ln v, e^rank is at least c u / w, and c at least 2 (1 - v) / (1 + v). Most words
    # of a long text are out of reach by that alone, and need no logarithm.
    drawn = drawn.withColumn("near", (1 - F.col("v")) * 2 * F.col("u") <= F.col("reach") * (F.col("v") + 1))
    # The texts share a word's draws; only the step depends on its weight.
    drawn = drawn.select("*", F.when(F.col("near"), -F.ln("u")).alias("r"),
                         (F.shiftrightunsigned("h", 52) / 4096.0).alias("b"),
                         F.when(F.col("near"), F.ln(-F.ln("v"))).alias("log_c"))
    # A word that occurs once has log weight 0, and so step 0.
    drawn = drawn.select("*", *(F.when(F.col(f"weight{i}") == 0, F.lit(0).cast("long")).otherwise(
        F.floor(F.col(f"weight{i}") / F.col("r") + F.col("b"))).alias(f"step{i}") for i in range(n)))
    drawn = drawn.select("*", *((F.col("log_c") - F.col("r") * (F.col(f"step{i}") - F.col("b") + 1)).alias(f"rank{i}")
                                for i in range(n)))

    def ranked(i: int) -> Column:
        code = (F.col("h").bitwiseAND(0xFFFF) + F.col(f"step{i}") * 40503).bitwiseAND(0xFFFF)
        # Ranks lie between -100 and 10, as r (t - b + 1) is at most ln w + r.
        return F.shiftleft(((F.col(f"rank{i}") + 128) * (1 << 22)).cast("long"), 16).bitwiseOR(code).alias(f"ranked{i}")
    near = reduce(or_, (F.coalesce(F.col(f"rank{i}") <= F.col(f"bound{i}"), F.lit(False)) for i in range(n)))
    # A filter would be moved below the projections and repeat their work.
    return drawn.select(*keep, "place", F.inline(F.when(near, F.array(F.struct(*map(ranked, range(n)))))))


def fingerprints(rows: DataFrame, key: list[str], texts: list[str]) -> DataFrame:
    """``key`` and the columns ``texts`` of ``rows``, each text replaced by its fingerprint.

    Each row's key must be its own. The fingerprint is a string of SAMPLES hexadecimal codes.
    A null text and one without words count as one empty word. Texts of one row that share
    words cost little more than one. If the rows are already partitioned by one of the ``key``
    columns, nothing is shuffled.
    """
    named = rows.select(*key, F.posexplode(F.array(*(F.coalesce(t, F.lit("")) for t in texts))).alias("which", "text"))
    split = named.select(*key, "which", F.split(
        F.btrim("text", F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+").alias("words"))
    words = split.select(*key, "which", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    numbers = range(len(texts))
    counts = words.groupBy(*key, F.xxhash64("word").alias("word")).agg(
        *(F.count(F.when(F.col("which") == i, 1)).alias(f"count{i}") for i in numbers),
        *(F.max(F.when(F.col("which") == i, F.col("n_words"))).alias(f"n_words{i}") for i in numbers))
    weights = counts.select(*key, "word", *(F.ln(F.col(f"count{i}").cast("double")).alias(f"weight{i}")
                                            for i in numbers),  # null for a count of 0
                            *(F.ln(REACH / F.col(f"n_words{i}")).alias(f"bound{i}") for i in numbers),
                            F.greatest(*(F.col(f"count{i}") * REACH / F.col(f"n_words{i}") for i in numbers),
                                       F.lit(0.0)).alias("reach"))
    least = _ranked(weights, key, len(texts)).groupBy(*key, "place").agg(
        *(F.min(f"ranked{i}").alias(f"ranked{i}") for i in numbers))

    def code(ranked: str) -> Column:
        return F.lpad(F.lower(F.hex(F.col(ranked).bitwiseAND(0xFFFF))), CODE_DIGITS, "0")
    codes = least.groupBy(*key).agg(*(
        F.sort_array(F.collect_list(F.struct("place", code(f"ranked{i}").alias("code")))).alias(t)
        for i, t in enumerate(texts)))
    return codes.select(*key, *(F.array_join(F.col(t)["code"], "").alias(t) for t in texts))


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two fingerprints agree: an estimate of the texts' weighted
    Jaccard similarity."""
    def code(fingerprint: str, i: Column) -> Column:
        return F.substring(F.col(fingerprint), i * CODE_DIGITS + 1, F.lit(CODE_DIGITS))
    places = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    return F.size(F.filter(places, lambda i: code(a, i) == code(b, i))) / float(SAMPLES)
