"""Boilerplate lines: those that many different sites carry.

For each line, a HyperLogLog sketch of the sites it occurs on is merged by aggregation.
Only where the sketch's estimate is too close to the threshold to trust are the sites
counted exactly. Lines of too many sites are then cut from every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import WHITE_SPACE, packed, stored
from lambdacart.operators.joins import broadcast_if_small

SKETCH_BITS = 8
# Estimates within this share of the threshold are checked: over three standard errors,
# each 0.83 / sqrt(2^SKETCH_BITS) = 5 %.
UNSURE = 0.2


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash(line: Column) -> Column:
    """Equal for lines that differ only in white space around them; null for blank ones."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """(line, sites): hashes of the lines that at least ``min_sites`` distinct sites carry.
    ``sites`` is exact near the threshold and estimated beyond. A null site counts for none."""
    lines = docs.select(F.col(site).alias("site"), F.explode(F.array_distinct(_lines("text"))).alias("text"))
    lines = lines.select("site", _hash(F.col("text")).alias("line")).where("line is not null and site is not null")
    counted = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("site").alias("a"),
                                  F.max("site").alias("b"))
        .where((F.col("a") != F.col("b")) | F.lit(min_sites < 2))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - UNSURE)), "line-spread")
    unsure = counted.where(F.col("sites") <= min_sites * (1 + UNSURE)).select("line")
    exact = (lines.join(broadcast_if_small(unsure, label="lines near the threshold"), "line").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites")))
    sure = counted.where(F.col("sites") > min_sites * (1 + UNSURE))
    return sure.unionByName(exact.where(F.col("sites") >= min_sites))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    Which lines go depends on the text alone, so equal texts stay equal. Blank lines stay;
    null texts stay null. A column ``lines_removed`` of ``docs`` is replaced.
    """
    docs = docs.drop("lines_removed")
    found = stored(boilerplate_lines(docs, site, min_sites), "boilerplate")
    numbered = docs.select(F.xxhash64("text").alias("key"), F.posexplode(_lines("text")).alias("at", "text"))
    hits = numbered.select("key", "at", _hash(F.col("text")).alias("line")).join(
        broadcast_if_small(found.select("line"), label="boilerplate lines"), "line")
    cuts = stored(hits.groupBy("key").agg(F.collect_set("at").alias("cuts")), "line-cuts")
    rows = packed(docs, key=F.xxhash64("text")).join(broadcast_if_small(cuts, label="cuts"), "key", "left")
    kept = F.filter(F.transform(_lines("row.text"), lambda line, i: F.when(
        ~F.array_contains("cuts", i), line)), lambda line: line.isNotNull())
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns),
                       F.coalesce(F.size("cuts"), F.lit(0)).alias("lines_removed"))
