"""Passages that repeat earlier text, removed word by word.

A passage counts as a repeat if a run of ``min_words`` words also starts earlier in the
corpus. Comparing every run of every text would move several times the corpus, so seeds
come first: short n-grams picked by winnowing, which picks the same ones wherever the
same long run occurs. Seeds found in one place only are dropped. Around the others,
matches are extended to both sides: the full runs that hold the seed are compared by hash
with the earliest place that has them. Runs that follow each other make up the maximal
repeat, whose words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import stored
from lambdacart.llm.words import Words, mix, ngrams, text_chunks

SEED_WORDS = 6


def _seeds(words: Words, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all runs of ``min_words`` words: for each run, the place of its seed in the
    list of seeds; and each seed's hash and text. A run's seed is its n-gram of the least
    mixed hash, the leftmost of equals, so equal runs have equal seeds."""
    seed_words = min(SEED_WORDS, min_words)
    grams, at = ngrams(hashes, words.first, seed_words)
    rank = np.full(len(hashes) + min_words, 2**64 - 1, dtype=np.uint64)
    rank[at] = mix(grams)
    runs = ngrams(hashes, words.first, min_words)[1]
    best, where = rank[runs], runs.copy()
    for shift in range(1, min_words - seed_words + 1):
        other = rank[runs + shift]
        less = other < best
        best[less] = other[less]
        where[less] = runs[less] + shift
    new = np.ones(len(where), dtype=bool)
    new[1:] = where[1:] != where[:-1]
    picked = where[new]
    return np.cumsum(new) - 1, rank[picked], np.searchsorted(words.first, picked, side="right") - 1


def _emit_seeds(min_words: int):
    """Each text's distinct seeds, with how often the text has them (2 for more)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(chunk.column("text"))
                _, seed, text = _seeds(words, words.hashes(), min_words)
                order = np.lexsort((seed, text))
                seed, text = seed[order], text[order]
                new = np.ones(len(seed), dtype=bool)
                new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[new].view(np.int64)), chunk.column("row_id").take(pa.array(text[new]))],
                    ["seed", "row_id"])
    return run


def _emit_runs(min_words: int):
    """The runs around shared seeds: hash and place of each, once for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(chunk.column("text"))
                hashes = words.hashes()
                runs, at = ngrams(hashes, words.first, min_words)
                seed_of, seed, text = _seeds(words, hashes, min_words)
                shared = np.zeros(len(seed), dtype=bool)
                lists = chunk.column("seeds")
                cut = np.searchsorted(text, np.arange(chunk.num_rows + 1))
                for i in range(chunk.num_rows):
                    if lists[i].is_valid:
                        wanted = np.asarray(lists[i].values).view(np.uint64)
                        shared[cut[i]:cut[i + 1]] = np.isin(seed[cut[i]:cut[i + 1]], wanted)
                keep = shared[seed_of] if len(seed_of) else np.zeros(0, dtype=bool)
                runs, at, text = runs[keep], at[keep], text[seed_of[keep]]
                order = np.lexsort((at, runs, text))
                runs, at, text = runs[order], at[order], text[order]
                new = np.ones(len(runs), dtype=bool)
                new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
                runs, at, text = runs[new], at[new], text[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), chunk.column("row_id").take(pa.array(text)),
                     pa.array((at - words.first[text]).astype(np.int32))], ["run", "row_id", "start"])
    return run


def _remove(min_words: int):
    """Cut the words that repeated runs cover. Runs that start earlier in the same text are found here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(chunk.column("text"))
                runs, at = ngrams(words.hashes(), words.first, min_words)
                cut = np.searchsorted(at, words.first)
                starts, n_removed, texts = chunk.column("starts"), [], []
                raw = words.data.tobytes()
                for i in range(chunk.num_rows):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    own = runs[cut[i]:cut[i + 1]]
                    uniques, first, back = np.unique(own, return_index=True, return_inverse=True)
                    repeated = first[back] < np.arange(len(own))
                    if starts[i].is_valid:
                        elsewhere = np.zeros(len(uniques), dtype=bool)
                        elsewhere[back[np.asarray(starts[i].values)]] = True
                        repeated |= elsewhere[back]
                    covered = np.zeros(b - a + 1, dtype=np.int64)
                    hit = np.flatnonzero(repeated)
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + min_words, -1)
                    keep = np.cumsum(covered[:-1]) == 0
                    n_removed.append(int(b - a - keep.sum()))
                    texts.append(b" ".join([raw[s:e] for s, e in zip(words.starts[a:b][keep].tolist(),
                                                                     words.ends[a:b][keep].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the words that repeat earlier text.

    A word goes if a run of ``min_words`` consecutive words of one document covers it and
    the same run also starts earlier: in a smaller doc_id, or further ahead in the same
    document. Runs are judged on the texts as given. The kept words are joined by single
    spaces; a null text has none. doc_id must be unique; a document without one comes
    before all others, and several of them are judged as one document's copies.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"))
    seeds = texts.select("row_id", "text").mapInArrow(_emit_seeds(min_words), "seed long, row_id long")
    shared = seeds.groupBy("seed").agg(F.min("row_id").alias("a"), F.max("row_id").alias("b")).where("a < b")
    # A text's seeds are fewer than its words, so this list is no larger than the text.
    lists = seeds.join(shared.select("seed"), "seed").groupBy("row_id").agg(F.collect_list("seed").alias("seeds"))
    seeded = texts.select("row_id", "text").join(stored(lists, "seeds"), "row_id")

    runs = stored(seeded.mapInArrow(_emit_runs(min_words), "run long, row_id long, start int"), "runs")
    earliest = runs.groupBy("run").agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
    later = runs.join(earliest.where("first_id < last_id").select("run", "first_id"), "run").where("row_id > first_id")
    starts = stored(later.groupBy("row_id").agg(F.collect_list("start").alias("starts")), "repeats")
    return texts.join(starts, "row_id", "left").select("doc_id", "text", "starts").mapInArrow(
        _remove(min_words), "doc_id long, n_words long, n_removed long, text string")
