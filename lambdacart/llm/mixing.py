"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A source's budget becomes a hash threshold: documents
below it are taken. The threshold comes from a histogram of words by source and leading
hash bits; only the bucket that the budget ends in is looked at more closely, twice by
further bits and then by single documents. A larger budget has a larger threshold, so it
takes the same documents and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.llm.tables import WORD, packed, stored
from lambdacart.operators.joins import broadcast_if_small

HASH_BITS = 63
BUCKET_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt by weight.

    No target exceeds ``max_repeats`` times its source; what is over goes to the others
    by weight. All open sources then get the same words per unit of weight, the level,
    and sources are full in the order of limit per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (totals.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .where("weight > 0").withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("full", F.coalesce(F.sum("limit").over(
                  by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("level", (F.col("budget") - F.col("full")) / F.sum("weight").over(rest)))
    # The level of the first source, in that order, that it does not fill.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("full", "level"))
    open_level = F.min(fits).over(everything).getField("level")
    return levels.withColumn("target", F.least(F.col("limit"), F.coalesce(open_level * F.col("weight"), F.col("limit")))
                             ).select("source", "source_size", "target")


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole ``rounds`` it is taken and the highest hash, ``upto``, that is taken once more."""
    size, target = F.col("source_size"), F.col("target")
    rounds = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long")
    open_budget = targets.withColumn("rounds", rounds).withColumn("left", target - F.col("rounds") * size)
    here = open_budget.select(F.col("source").alias("named"), "left", F.lit(0).cast("long").alias("prefix"))
    bits = 0
    for step in (BUCKET_BITS, BUCKET_BITS, HASH_BITS - 2 * BUCKET_BITS):
        inside = sizes.join(broadcast_if_small(here, label="open buckets"),
                            F.col("source").eqNullSafe(F.col("named"))
                            & (F.shiftright("hash", HASH_BITS - bits) == F.col("prefix")))
        bits += step
        sums = (inside.groupBy("named", "left", F.shiftright("hash", HASH_BITS - bits).alias("prefix"))
                .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("named").orderBy("prefix"))
        sums = sums.withColumn("before", upto - F.col("words"))
        if bits < HASH_BITS:  # the bucket in which the budget ends
            here = sums.where("before <= left").groupBy("named").agg(
                F.max_by(F.struct((F.col("left") - F.col("before")).alias("left"), "prefix"), "prefix").alias("b")
            ).select("named", "b.left", "b.prefix")
    # Single documents now: take one if that brings the sum closer to the budget.
    last = sums.groupBy("named").agg(
        F.max(F.when(F.col("before") + F.col("words") / 2 <= F.col("left"), F.col("prefix"))).alias("taken"),
        F.min("prefix").alias("first"))
    last = last.select("named", F.coalesce("taken", F.col("first") - 1).alias("upto"))
    return open_budget.join(last, F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.col("source").alias("named"), "source_size", "target", "rounds", F.coalesce("upto", F.lit(-1)).alias("upto"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 2,
                size: Column | None = None) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` (both of the row's source) and
    ``copies``, how often the mix takes the document: 0 to ``max_repeats``.

    ``weights`` has (source, weight), one row per source; null is a source of its own.
    Sources without a positive weight are not taken. The words taken of a source differ
    from its target by less than one document. The choice depends on doc_id and text
    alone, so reruns agree; rows equal in both are taken together. Empty documents count
    nothing and are taken as often as their hash says. ``size`` defaults to
    ``word_count()``. Columns of ``docs`` with the four names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count() if size is None else size)
    content = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    mark = F.xxhash64(*content).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    sizes = stored(docs.select("source", "size", mark.alias("hash")), "mixing")
    side = broadcast_if_small(stored(_thresholds(sizes, source_targets(sizes, weights, share, max_repeats)),
                                     "thresholds"), label="source thresholds")
    rows = packed(docs, source=F.col("source"), hash=mark)
    more = F.when(F.col("hash") <= F.col("upto"), 1).otherwise(0)
    return rows.join(side, rows.source.eqNullSafe(side.named), "left").select(
        "row.*", "source_size", "target", F.coalesce(F.least(F.col("rounds") + more, F.lit(max_repeats)),
                                                     F.lit(0)).cast("int").alias("copies"))


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus itself: each document as many times as ``copies`` says."""
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    return mixed.where("copies > 0").select(row, F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
