"""The corpus operators applied to the tables of a data folder.

Every function takes a session and the folder, works on all rows and whole texts of its
tables, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart.llm import (decontamination, language, line_dedup, lm_scoring, mixing, near_dedup,
                            sharding, substring_dedup, subwords, toxicity, whitening)
from lambdacart.llm.tables import read_table

N_SHARDS = 8
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MIX_REPEATS = 2


def fold(parts: int) -> Column:
    """A document's part for hold-outs, 0 to ``parts`` - 1, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes, with each document's size and checksum."""
    sized = documents(spark, folder).select("doc_id", sharding.byte_size().alias("size"),
                                            F.crc32("text").alias("text_crc32"))
    return sharding.shard_by_bytes(sized, N_SHARDS, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten sources carry."""
    return line_dedup.remove_boilerplate(documents(spark, folder)).select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: one row for each such pair, and none for clean documents."""
    return decontamination.leaked_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without a fifth of them that is held out."""
    model = toxicity.fit_toxicity(documents(spark, folder).where(fold(5) != 0), read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents(spark, folder), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "language")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that deals half as many words again as
    there are to the sources by weight, with no document more than twice."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MIX_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), shingle_words=4, percent=80).drop("text_key")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that a tenth of them is held out from."""
    docs = documents(spark, folder).select("doc_id", "text")
    scores = lm_scoring.score_documents(docs, docs.where(fold(10) != 0))
    return scores.withColumn("held_out", fold(10) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of every document, learned without a quarter of them."""
    docs = documents(spark, folder)
    dictionaries = language.fit_dictionaries(docs.where(fold(4) != 2))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("nearest").alias("lang_pred"), "score",
                        "margin", (F.col("lang") != F.col("nearest")).alias("narrow"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 20-word runs that also start earlier."""
    cut = substring_dedup.remove_repeats(documents(spark, folder), min_words=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding: one row for each of them."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    white = whitening.whiten(table, whitening.quantised(F.col("embedding")))
    return white.select("row.vec_id", "n", "deviation", "explained", "identity_error",
                        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text they spell.
    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    vocabulary = subwords.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spelled = subwords.decode_ids(subwords.encode_texts(documents(spark, folder), vocabulary), vocabulary)
    return spelled.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
