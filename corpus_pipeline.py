"""From raw documents to training shards, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the folder of
the other tables. ``run`` applies them in order and keeps each result as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lambdacart.llm import decontamination, mixing, near_dedup, queries, sharding, toxicity
from lambdacart.llm.tables import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier, trained on all labels, calls toxic."""
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return decontamination.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal words to the sources by weight: some documents come twice, some not at all."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.take_copies(mixing.mix_sources(docs, weights, queries.MIX_SHARE, queries.MIX_REPEATS), docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in one of the shards, in order and of nearly equal bytes."""
    return sharding.shard_by_bytes(docs, queries.N_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
