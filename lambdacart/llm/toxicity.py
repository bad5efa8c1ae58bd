"""A small convolutional network that scores the toxicity of whole texts.

Each word has the sum of two hashed embeddings, of the word and of its first letters.
Filters of one, two and three words slide over the text; the highest response of each
filter feeds a logistic layer. Training and scoring run in Spark tasks, over all
labelled documents. The decision threshold is calibrated for each
language, which is guessed from the text's words, and the score is shifted so that the
threshold is always 0.5.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.words import LETTERS_AND_DIGITS, Words, text_chunks
from lambdacart.operators.joins import broadcast_if_small

BUCKETS = 1 << 16
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
HEAD_BYTES = 6
PADS = max(WIDTHS)
# Imagined occurrences of each word, dealt like the classes.
PRIOR = 2
# When thresholds are set, a clean text called toxic counts as this many errors.
CLEAN_WEIGHT = 2

# Texts that one task trains on, and bytes of text that it holds at once.
TEXTS_PER_TASK = 15_000
BLOCK_BYTES = 16 << 20
# Thresholds are set on logits between -LOGITS and LOGITS, in so many bins for each unit.
LOGITS = 64
BINS = 128
# Numbers that are added up together. Rows of so few stay small objects in every JVM.
SLICE = 1 << 13


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of the words and of their heads, with PADS empty places (row 0) after
    each text; and where each text starts (and the last ends)."""
    words = Words(texts, LETTERS_AND_DIGITS)
    places = np.arange(len(words.starts)) + PADS * words.text_of()
    starts = words.first + PADS * np.arange(len(words.first))
    ids = np.zeros((2, int(starts[-1])), dtype=np.int64)
    rows = np.uint64(BUCKETS - 1)
    ids[0, places] = 1 + (words.hashes() % rows).astype(np.int64)
    ids[1, places] = 1 + (words.hashes(HEAD_BYTES) % rows).astype(np.int64)
    return ids[0], ids[1], starts


def many_word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_ids`` of many texts, worked out for a few texts at a time."""
    word, head, starts = [], [], [np.zeros(1, dtype=np.int64)]
    for chunk in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
        w, h, at = word_ids(chunk.column("text"))
        word.append(w.astype(np.int32))
        head.append(h.astype(np.int32))
        starts.append(at[1:] + starts[-1][-1])
    return np.concatenate(word), np.concatenate(head), np.concatenate(starts)


@dataclass
class ToxicityModel:
    words: np.ndarray
    heads: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    languages: list[str]
    language_words: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))

    def responses(self, word: np.ndarray, head: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Every filter's response at every place; windows that leave their text get -inf."""
        x = self.words[word] + self.heads[head]
        out = np.empty((len(x), FILTERS * len(WIDTHS)), dtype=np.float32)
        for i, width in enumerate(WIDTHS):
            y = x @ self.filters[i][0]
            for j in range(1, width):
                y[:-j] += x[j:] @ self.filters[i][j]
            out[:, i * FILTERS:(i + 1) * FILTERS] = y
        for back in range(1, PADS):
            out[starts[1:] - back] = -np.inf
        return out

    def logits(self, word: np.ndarray, head: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = np.maximum.reduceat(self.responses(word, head, starts), starts[:-1], axis=0)
        return np.maximum(pooled, 0) @ self.output + self.bias

    def language(self, word: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.language_words[word], starts[:-1], axis=0).argmax(axis=1)

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score and guessed language of each text."""
        if not len(texts):
            return np.zeros(0), np.zeros(0, dtype=np.int64)
        word, head, starts = word_ids(texts)
        language = self.language(word, starts)
        shifted = self.logits(word, head, starts) - self.thresholds[language]
        return 1 / (1 + np.exp(-shifted.astype(np.float64).clip(-50, 50))), language


def _start(yes: np.ndarray, no: np.ndarray, toxic: float, tongues: np.ndarray, languages: list[str], seed: int = 7) -> ToxicityModel:
    """The untrained network. Its first dimension is how much likelier a bucket occurs in toxic
    texts, as a logarithm, shrunk for rare ones; ``yes`` and ``no`` count the texts with it."""
    rng = np.random.default_rng(seed)
    prior = np.clip(toxic, 1e-6, 1 - 1e-6)
    odds = np.log((yes + PRIOR * prior) / (no + PRIOR * (1 - prior))) - np.log(prior / (1 - prior))
    tables = rng.normal(0, 0.05, (2, BUCKETS, DIMENSIONS)).astype(np.float32)
    tables[:, :, 0] = odds
    tables[:, 0] = 0
    likely = np.log((tongues + 0.1) / (tongues.sum(axis=0) + 0.1 * BUCKETS))
    likely[0] = 0
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    return ToxicityModel(tables[0], tables[1], filters, np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -2.0,
                         languages, likely.astype(np.float32), np.zeros(len(languages), np.float32))


def _learn(model: ToxicityModel, past: list[np.ndarray], texts: pa.Array, toxic: np.ndarray, rng: np.random.Generator,
           epochs: int = 4, rate: float = 0.05) -> None:
    """Fit the network to some texts by AdaGrad; ``past`` holds the squared gradients so far."""
    word, head, starts = many_word_ids(texts)
    tables = _tables(model)

    def step(i: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        past[i][rows] += gradient * gradient
        tables[i][rows] -= rate * gradient / np.sqrt(past[i][rows])

    def places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of some texts, and where each text starts among them."""
        lengths = starts[rows + 1] - starts[rows]
        at = np.concatenate([[0], np.cumsum(lengths)])
        return np.arange(at[-1]) + np.repeat(starts[rows] - at[:-1], lengths), at

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // 64)):
            take, at = places(batch)
            response = model.responses(word[take], head[take], at)
            pooled = np.maximum.reduceat(response, at[:-1], axis=0)
            score = 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ model.output + model.bias)))
            error = ((score - toxic[batch]) / len(batch)).astype(np.float32)
            back = error[:, None] * model.output * (pooled > 0)
            step(len(tables) - 1, np.maximum(pooled, 0).T @ error)
            model.bias -= rate * float(error.sum())
            # The place of each filter's highest response, which alone learns.
            place, which = np.nonzero(response == np.repeat(pooled, np.diff(at), axis=0))
            owner = np.searchsorted(at, place, side="right") - 1
            _, one = np.unique(owner * response.shape[1] + which, return_index=True)
            place, which, owner = place[one], which[one], owner[one]
            push = back[owner, which]
            for i, width in enumerate(WIDTHS):
                mine = (which // FILTERS == i) & (push != 0)
                p, f, g = place[mine], which[mine] % FILTERS, push[mine]
                change = np.zeros_like(model.filters[i])
                for j in range(width):
                    w, h = word[take[p + j]], head[take[p + j]]
                    x = model.words[w] + model.heads[h]
                    np.add.at(change[j].T, f, g[:, None] * x)
                    into = g[:, None] * model.filters[i][j][:, f].T
                    for table, ids in ((0, w), (1, h)):
                        rows, where = np.unique(ids, return_inverse=True)
                        total = np.zeros((len(rows), DIMENSIONS), np.float32)
                        np.add.at(total, where, into)
                        total[rows == 0] = 0
                        step(table, total, rows)
                step(2 + i, change)


def _tables(model: ToxicityModel) -> list[np.ndarray]:
    return [model.words, model.heads, *model.filters, model.output]


def _best_threshold(counts: np.ndarray) -> float:
    """The cut with the least weighted errors, amid its gap; 0 without both classes. ``counts``
    has the clean and the toxic texts by their logit's bin."""
    if not counts.sum(axis=1).all():
        return 0.0
    used = np.flatnonzero(counts.sum(axis=0))
    values, (clean, bad) = (used + 0.5) / BINS - LOGITS, counts[:, used]
    missed, clean_below = (np.concatenate([[0], np.cumsum(x)]) for x in (bad, clean))
    errors = missed + CLEAN_WEIGHT * (clean_below[-1] - clean_below)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float(np.mean([(edges[b] + edges[b + 1]) / 2 for b in best]))


def _summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """``work`` makes one array from the rows of each task; this is the sum of them all. The
    arrays are added up in slices by Spark tasks, so that only their sum reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(batches)
        for k in range(0, 0 if made is None else len(made), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([made[k:k + SLICE].astype(np.float32).tobytes()])], ["at", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(batch.column("at").to_pylist(), batch.column("data")):
                sums[k] = sums.get(k, 0) + np.frombuffer(data.as_buffer(), dtype=np.float32).astype(np.float64)
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total.tobytes()])], ["at", "data"])
    schema = "at long, data binary"
    found = rows.mapInArrow(run, schema).repartition("at").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.data) for r in sorted(found, key=lambda r: r.at)]) if found else None


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on all of ``docs`` (doc_id, text, lang) that have ``labels`` (doc_id, toxic 0 or 1), whole
    texts. Without any labelled text there is no model.

    Tasks count words first, over all texts. From the network that the counts give, each task
    trains on its own texts, and the changes are averaged. A fifth of the texts, chosen by a
    hash, is left out of both; all of it sets the thresholds.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang").join(
        broadcast_if_small(known, label="labels"), "doc_id").select(
        "text", "lang", "toxic", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(5)) == 4).alias("left_out"))
    found = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return None
    languages = sorted({r.lang for r in found if r.lang}) or ["und"]
    fitted, left_out = texts.where("not left_out"), texts.where("left_out")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen, tongues, classes = np.zeros((2, 2, BUCKETS)), np.zeros((BUCKETS, len(languages))), np.zeros(2)
        for chunk in (c for batch in batches for c in text_chunks(batch)):
            word, head, starts = word_ids(chunk.column("text"))
            text, toxic = np.repeat(np.arange(len(chunk)), np.diff(starts)), np.asarray(chunk.column("toxic"))
            tongue = np.array([languages.index(x) if x else 0 for x in chunk.column("lang").to_pylist()])
            real = word > 0
            for i, ids in enumerate((word, head)):
                pairs = np.unique(text[real] * BUCKETS + ids[real])
                for kind in (0, 1):
                    seen[i, kind] += np.bincount(pairs[toxic[pairs // BUCKETS] == kind] % BUCKETS, minlength=BUCKETS)
            tongues += np.bincount(word[real] * len(languages) + tongue[text[real]], minlength=tongues.size).reshape(tongues.shape)
            classes += np.bincount(toxic, minlength=2)
        return np.concatenate([seen.ravel(), tongues.ravel(), classes])

    counts = _summed(fitted, count)
    if counts is None:
        counts = np.zeros(4 * BUCKETS + BUCKETS * len(languages) + 2)
    seen, classes = counts[:4 * BUCKETS].reshape(2, 2, BUCKETS), counts[-2:]
    model = _start(seen[:, 1], seen[:, 0], classes[1] / max(classes.sum(), 1),
                   counts[4 * BUCKETS:-2].reshape(BUCKETS, -1), languages)
    first = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        mine, rng = pickle.loads(pickle.dumps(first.value)), np.random.default_rng(7)
        past, block, size, rows = [np.full_like(t, 1e-3) for t in _tables(mine)], [], 0, 0
        for chunk in (c for batch in batches for c in [*text_chunks(batch)]):
            block.append(chunk)
            size, rows = size + chunk.column("text").nbytes, rows + len(chunk)
            if size > BLOCK_BYTES:
                _learn_block(mine, past, block, rng)
                block, size = [], 0
        if block:
            _learn_block(mine, past, block, rng)
        if not rows:
            return None
        changes = [new - old for new, old in zip(_tables(mine), _tables(first.value))]
        # A word's vector is averaged over the tasks that met the word.
        met = [np.any(t != 0, axis=1) for t in changes[:2]]
        return np.concatenate([*(t.ravel() for t in changes), *met, [mine.bias - first.value.bias, 1]])

    tasks = max(1, -(-int(classes.sum()) // TEXTS_PER_TASK))
    changes = _summed(fitted.coalesce(tasks), learn)
    first.destroy()
    if changes is not None:
        met, at = changes[-2 * BUCKETS - 2:-2].reshape(2, BUCKETS, 1), 0
        for i, table in enumerate(_tables(model)):
            table += (changes[at:at + table.size].reshape(table.shape) / (np.maximum(met[i], 1) if i < 2 else changes[-1])).astype(np.float32)
            at += table.size
        model.bias += float(changes[-2] / changes[-1])
    trained = docs.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bins = np.zeros((len(languages), 2, 2 * LOGITS * BINS))
        for chunk in (c for batch in batches for c in text_chunks(batch)):
            word, head, starts = word_ids(chunk.column("text"))
            logit = trained.value.logits(word, head, starts).clip(-LOGITS, LOGITS - 1 / BINS)
            np.add.at(bins, (trained.value.language(word, starts), np.asarray(chunk.column("toxic")),
                             ((logit + LOGITS) * BINS).astype(int)), 1)
        return bins.ravel()

    bins = _summed(left_out, place)
    trained.destroy()
    if bins is not None:
        model.thresholds[:] = [_best_threshold(b) for b in bins.reshape(len(languages), 2, -1)]
    return model


def _learn_block(model: ToxicityModel, past: list[np.ndarray], block: list[pa.RecordBatch], rng: np.random.Generator) -> None:
    rows = pa.Table.from_batches(block)
    _learn(model, past, pa.concat_arrays(rows.column("text").cast(pa.large_string()).chunks), np.asarray(rows.column("toxic")) == 1, rng)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, language): the score of each whole text, 0.5 or more meaning toxic,
    and the language whose threshold was used. Null and empty texts score alike, low.
    Without a model every score is 0 and the language null."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("language"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                score, language = shared.value.scores(chunk.column("text"))
                names = pa.array([shared.value.languages[i] for i in language], pa.string())
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(score, pa.float64()), names],
                                                 ["doc_id", "score", "language"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, language string")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns as they were; all rows without a model."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                yield chunk.filter(pa.array(shared.value.scores(chunk.column("text"))[0] < 0.5))
    return docs.mapInArrow(run, docs.schema)
