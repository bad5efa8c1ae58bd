"""Language-model scores of whole documents.

The model is prediction by partial matching over bytes. A trie holds how often each byte
followed each context of up to ORDER bytes in the training documents. A byte unseen in a
context costs an escape to the next shorter one, in which the bytes already seen are
excluded. Both are worked out once when the trie is built, so that scoring only looks up
the longest known match of each byte. The whole trie is a table. Tasks hold its frequent
contexts, and what they cannot tell from those is joined to the table.

The words of a text are scored with A-Z in lower case, one space between them and an end
mark; every document starts from the same empty context. Beside the model's score stands
that of single word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import stored
from lambdacart.llm.words import LOWER_CASE, Words, mix, text_chunks

ORDER = 5
END = 0x0A
# Most nodes of one depth that every task holds; those of rarer contexts stay in the table.
MAX_NODES = 1 << 21
# Words at least this frequent are known to every task; there are at most 1 / FREQUENT of them.
FREQUENT = 2.0 ** -22
# Stands for the end of a document among the word hashes.
END_WORD = int(mix(np.array([END], dtype=np.uint64)).view(np.int64)[0])


def _context_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to score, itself and the ORDER bytes before it as one number; and
    where each text's begin (and the last end)."""
    lengths = words.ends - words.starts
    place = np.concatenate([[0], np.cumsum(lengths + 1)])
    sizes = np.maximum(np.diff(place[words.first]), 1)
    begins = np.concatenate([[0], np.cumsum(sizes + ORDER)])[:-1] + ORDER
    stream = np.full(int((sizes + ORDER).sum()), 0x20, dtype=np.uint8)
    word_at = place[:-1] + np.repeat(begins - place[words.first[:-1]], words.counts)
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    stream[inside + np.repeat(word_at, lengths)] = words.data[inside + np.repeat(words.starts, lengths)]
    stream[begins + sizes - 1] = END
    for back in range(1, ORDER + 1):
        stream[begins - back] = END
    grams = np.zeros(len(stream) - ORDER if len(stream) else 0, dtype=np.uint64)
    for i in range(ORDER + 1):
        grams = grams << np.uint64(8) | stream[i:i + len(grams)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(first[-1]) + np.repeat(begins - ORDER - first[:-1], sizes)
    return grams[take], first


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counted values of several parts as one."""
    values, back = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    return [(values, np.bincount(back, np.concatenate([n for _, n in parts]), len(values)).astype(np.int64))]


def _count(kind: str):
    """A task's distinct words, or byte contexts, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(chunk.column("text"), LOWER_CASE)
                if kind == "words":
                    ends = np.full(chunk.num_rows, END_WORD, dtype=np.int64).view(np.uint64)
                    values = np.concatenate([words.hashes(), ends])
                else:
                    values = _context_grams(words)[0]
                parts.append(np.unique(values, return_counts=True))
                waiting += len(parts[-1][0])
                if waiting > 4 * len(parts[0][0]) + 1_000_000:
                    parts, waiting = _tally(parts), 0
        values, counts = _tally(parts)[0]
        for i in range(0, len(values), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(values[i:i + 100_000].view(np.int64)),
                                              pa.array(counts[i:i + 100_000])], ["value", "n"])
    return run


def _counted(training: DataFrame, kind: str) -> DataFrame:
    rows = training.select("text").mapInArrow(_count(kind), "value long, n long")
    return stored(rows.groupBy("value").agg(F.sum("n").alias("n")), f"{kind}-counts")


@dataclass
class ContextTrie:
    """Per depth, from none to ORDER bytes of context: the grams seen, each with the log10
    probability of its last byte; the contexts, each with the log10 cost of leaving it; and
    whether these are all of the depth."""

    grams: list[np.ndarray]
    seen: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    whole: list[bool]

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each gram's last byte, and at how many depths, from the
        deepest, the context is not held here. The probability is then that of the rest."""
        result, missing = np.zeros(len(grams)), np.zeros(len(grams), dtype=np.int64)
        left = np.arange(len(grams))
        for d in range(ORDER, -1, -1):
            key = grams[left] & np.uint64((1 << 8 * (d + 1)) - 1)
            found, value = _find(self.grams[d], self.seen[d], key)
            result[left] += value
            left, key = left[~found], key[~found]
            held, value = _find(self.contexts[d], self.escapes[d], key >> np.uint64(8))
            result[left] += value
            if not self.whole[d]:
                missing[left[~held]] += 1
        result[left] -= np.log10(256)
        return result, missing


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0)


def _key(depth: Column, value: Column) -> Column:
    """Names a gram in the table; its bitwise complement names a context."""
    return F.shiftleft(depth.cast("long"), 48).bitwiseOR(value)


def _last_bytes(value: Column, n: Column) -> Column:
    return value.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (8 * n).cast("int")) - 1)


def fit_trie(training: DataFrame) -> tuple[ContextTrie, DataFrame]:
    """The trie of all texts of ``training``: its frequent contexts, and the table (key, log)
    of all. Each depth holds whole contexts, down to the least power-of-two count at which no
    more than MAX_NODES nodes remain; a context is held only if its shorter ones are."""
    full = _counted(training, "contexts")
    depths = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), F.col("value").bitwiseAND(
        F.lit((1 << 8 * (d + 1)) - 1)).alias("value")) for d in range(ORDER + 1))))
    nodes = stored(full.select(depths.alias("node"), "n").groupBy("node.depth", "node.value").agg(F.sum("n").alias("n"))
                   .withColumn("context", F.shiftrightunsigned("value", 8)), "trie-counts")
    totals = nodes.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    seen = stored(nodes.join(totals, ["depth", "context"]).select(
        "depth", "context", "value", "total", "kinds", F.log10((F.col("n") - 0.5) / F.col("total")).alias("log")), "trie-grams")
    # A byte seen after a context was also seen after the next shorter one.
    shorter = seen.select((F.col("depth") + 1).alias("depth"), F.col("value").alias("suffix"),
                          F.pow(F.lit(10.0), "log").alias("chance"))
    excluded = F.sum(F.coalesce("chance", F.lit(1 / 256)))
    # Half a count of every byte seen goes to those unseen.
    escape = F.col("kinds") / (2 * F.col("total")) / F.greatest(1 - F.col("excluded"), F.lit(1e-9))
    left = stored(seen.withColumn("suffix", _last_bytes(F.col("value"), F.col("depth"))).join(
        shorter, ["depth", "suffix"], "left").groupBy("depth", "context", "total", "kinds").agg(
        excluded.alias("excluded")).select("depth", "context", "total", F.log10(escape).alias("log")), "trie-contexts")

    histogram = seen.groupBy("depth", F.floor(F.log2("total")).alias("power")).count().collect()
    trie, least = ContextTrie([], [], [], [], []), 1
    for depth in range(ORDER + 1):
        room = MAX_NODES
        for power, rows in sorted(((r["power"], r["count"]) for r in histogram if r["depth"] == depth), reverse=True):
            room -= rows
            if room < 0:
                least = max(least, 2 << power)
                break
        for table, name, keys, logs in ((seen, "value", trie.grams, trie.seen), (left, "context", trie.contexts, trie.escapes)):
            kept = table.where((F.col("depth") == depth) & (F.col("total") >= least)).select(
                name, F.col("log").cast("float").alias("log")).toArrow()
            values = np.asarray(kept.column(name)).view(np.uint64)
            order = np.argsort(values)
            keys.append(values[order])
            logs.append(np.asarray(kept.column("log"))[order])
        trie.whole.append(least == 1)
    return trie, seen.select(_key(F.col("depth"), F.col("value")).alias("key"), "log").union(
        left.select(F.bitwise_not(_key(F.col("depth"), F.col("context"))), "log"))


def _from_table(asked: DataFrame, table: DataFrame) -> DataFrame:
    """(row, score) for the grams (row, word, missing, times, score) of which tasks miss the
    ``missing`` deepest contexts; ``score`` is the log10 probability without those."""
    depth = F.explode(F.sequence(ORDER + 1 - F.col("missing"), F.lit(ORDER))).alias("depth")
    steps = asked.select("word", "missing").distinct().select("word", depth)
    gram = _last_bytes(F.col("word"), F.col("depth") + 1)
    keys = steps.select("word", "depth", F.explode(F.array(
        _key(F.col("depth"), gram), F.bitwise_not(_key(F.col("depth"), F.shiftrightunsigned(gram, 8))))).alias("key"))
    known = keys.join(table, "key").groupBy("word").agg(
        F.max(F.when(F.col("key") >= 0, F.struct("depth", "log"))).alias("match"),
        F.collect_list(F.when(F.col("key") < 0, F.struct("depth", "log"))).alias("contexts"))
    # Contexts deeper than the longest match are left on the way to it.
    left = F.aggregate(F.filter("contexts", lambda c: c["depth"] > F.coalesce("match.depth", F.lit(-1))),
                       F.lit(0.0), lambda total, c: total + c["log"])
    known = known.select("word", left.alias("left"), F.col("match.log").alias("found"))
    return asked.join(known, "word", "left").select("row", (F.col("times") * (
        F.coalesce("left", F.lit(0.0)) + F.coalesce("found", "score"))).alias("score"))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    Both scores are log10 probabilities of the whole text, learned from all texts of
    ``training``. The base gives a token (a word, or the end) of count c the probability
    (c + 0.1) / (N + 0.1 (V + 1)) for N training tokens of V kinds; ``n_known`` counts
    tokens with c > 0. A null text counts as empty: it is its end alone. An empty
    ``training`` gives every byte the same probability.
    """
    trie, table = fit_trie(training)
    counts = _counted(training, "words")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = float(np.log10(total + 0.1 * (kinds + 1)))
    common = counts.where(F.col("n") >= max(1.0, total * FREQUENT)).toArrow()
    known = np.asarray(common.column("value"))
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast(
        (trie, known[order], np.log10(np.asarray(common.column("n"))[order] + 0.1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, logs = shared.value
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(chunk.column("text"), LOWER_CASE)
                n, rows = chunk.num_rows, np.arange(chunk.num_rows)
                token = np.concatenate([words.hashes().view(np.int64), np.full(n, END_WORD)])
                owner = np.concatenate([words.text_of(), rows])
                found, log = _find(known, logs, token)
                grams, first = _context_grams(words)
                distinct, back = np.unique(grams, return_inverse=True)
                value, missing = trie.look_up(distinct)
                score = np.add.reduceat(np.where(missing > 0, 0, value)[back], first[:-1]) if n else np.zeros(0)
                # One row per document with what is known here, one per rarer token, and one
                # per document and gram of a rarer context.
                rare, of = token[~found], owner[~found]
                at = np.flatnonzero(missing[back])
                text = np.searchsorted(first, at, side="right") - 1
                asked, times = np.unique(text * len(distinct) + back[at], return_counts=True)
                text, gram = np.divmod(asked, max(len(distinct), 1))
                extra = len(rare)
                row = np.asarray(chunk.column("row"))
                none, more = np.zeros(extra + len(gram), np.int64), np.zeros(extra + n, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([row, row[of], row[text]])),
                     pa.array(np.concatenate([mix(row.view(np.uint64)).view(np.int64), rare, distinct[gram].view(np.int64)])),
                     pa.concat_arrays([chunk.column("doc_id"), pa.nulls(len(none), pa.int64())]),
                     pa.array(np.concatenate([words.counts + 1, none])),
                     pa.array(np.concatenate([np.bincount(owner[found], minlength=n), none])),
                     pa.array(np.concatenate([np.bincount(owner, log, n), none])),
                     pa.array(np.concatenate([score, np.zeros(extra), value[gram]])),
                     pa.array(np.concatenate([more, missing[gram]])), pa.array(np.concatenate([more, times]))],
                    ["row", "word", "doc_id", "n_tokens", "n_known", "log", "score", "missing", "times"])
    parts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, "row long, word long, doc_id long, n_tokens long, n_known long, log double, score double, "
             "missing long, times long")
    if not all(trie.whole):
        parts = stored(parts, "scores")
        asked = parts.where("missing > 0")
        parts = parts.where("missing = 0")
    rare = F.col("n_tokens") == 0
    count = F.when(rare, F.coalesce("n", F.lit(0)))
    joined = parts.join(counts.withColumnRenamed("value", "word"), "word", "left").select(
        "row", "doc_id", "n_tokens", "score", F.when(rare, (count > 0).cast("long")).otherwise(F.col("n_known")).alias("n_known"),
        F.when(rare, F.log10(count + 0.1)).otherwise(F.col("log")).alias("log"))
    if not all(trie.whole):
        joined = joined.unionByName(_from_table(asked, table).withColumns(
            {"n_tokens": F.lit(0), "n_known": F.lit(0), "log": F.lit(0.0)}), allowMissingColumns=True)
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.sum("log") - F.sum("n_tokens") * norm).alias("base_score"), F.sum("score").alias("score")).drop("row")
