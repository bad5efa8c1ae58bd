"""Near-duplicate documents by word shingles.

One hash pass fills the bins of a one-permutation signature; empty bins borrow from a
full one by a fixed order of tries, so equal bins stay as likely as the sets are alike.
Groups of bins make bands, and documents that share a band's value share a bucket. A
bucket links its members to one of them only, the star's centre, so candidates grow with
the members and not with their pairs. The centre is the member that has most company over
all bands: among edited copies that is the one closest to the original, to which the
others are closer than to each other. Candidates are confirmed on full shingle sets.

A bucket whose members are not all in one component after that may still hold links across
components. They are found through the members' rarest shingles. Two sets that are alike
enough share one that comes early in both when shingles are ordered by how many members have
them, and enough must be left behind it in both. Edited copies of one text begin with the
shingles of their own edits, so they meet few others, however many copies there are.

Documents with equal shingle sets are one node from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.graph import connected_components
from lambdacart.llm.tables import packed, stored
from lambdacart.llm.words import LOWER_CASE, Words, mix, ngrams, text_chunks
from lambdacart.operators.joins import broadcast_if_small

# At a similarity of 0.8, 40 bands of 6 bins miss a pair with probability (1 - 0.8^6)^40 = 5e-6.
BANDS = 40
BAND_BINS = 6
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, in order, and where each text's begin (and the
    last ends). A text with fewer words than a shingle has one, of all its words."""
    words = Words(texts, LOWER_CASE)
    hashes = words.hashes()
    grams, at = ngrams(hashes, words.first, shingle_words)
    text = np.searchsorted(words.first, at, side="right") - 1
    for length in range(1, shingle_words):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            ends = np.column_stack([words.first[short], words.first[short] + length]).ravel()
            only, _ = ngrams(np.concatenate([hashes[a:b] for a, b in ends.reshape(-1, 2)]),
                             np.arange(len(short) + 1) * length, length)
            grams, text = np.concatenate([grams, mix(only + np.uint64(length))]), np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(texts) + 1))


def signatures(grams: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per text; texts without shingles keep empty bins."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    place = ((grams >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    flat = np.full(n * bins, _EMPTY)
    np.minimum.at(flat, text * bins + place, mix(grams))
    table = flat.reshape(n, bins)
    full = table.copy()
    row, col = np.nonzero((table == _EMPTY) & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(col.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(bins))
        value = table[row, source.astype(np.int64)]
        found = value != _EMPTY
        full[row[found], col[found]] = value[found]
        row, col = row[~found], col[~found]
    return full


def _set_digests(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """16 bytes per set that differ for different sets."""
    sums = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        total = np.zeros(len(grams) + 1, dtype=np.uint64)
        np.cumsum(mix(grams ^ np.uint64(salt)), out=total[1:])
        sums.append(total[first[1:]] - total[first[:-1]])
    return [bytes(x) for x in np.ascontiguousarray(np.column_stack(sums)).view(np.uint8).reshape(-1, 16)]


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                grams, first = shingle_sets(chunk.column("text"), shingle_words)
                bins = signatures(grams, first, BANDS * BAND_BINS).reshape(-1, BANDS, BAND_BINS)
                value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2])
                for i in range(BAND_BINS):
                    value = mix(value * np.uint64(0x9E3779B97F4A7C15) ^ bins[:, :, i])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, value.size + 1, BANDS), pa.int32()), pa.array(value.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), chunk.column("text_key"), pa.array(np.diff(first), pa.int64()),
                     pa.array(_set_digests(grams, first), pa.binary()), bands],
                    ["doc_id", "text_key", "n_shingles", "shingles", "bands"])
    return run


def _confirm(shingle_words: int, percent: int):
    """Pairs of texts whose shingle sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                a, first_a = shingle_sets(chunk.column("text"), shingle_words)
                b, first_b = shingle_sets(chunk.column("other_text"), shingle_words)
                keep = []
                for i in range(chunk.num_rows):
                    x, y = a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield chunk.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def candidate_stars(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b) of ``nodes`` (node, bands): each bucket's members with its centre.
    And (bucket, node) for the members that are no centre, where there are at least two."""
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    ranked = members.join(company, "node").select("bucket", "node", "company")
    centre = ranked.groupBy("bucket").agg(F.max(F.struct("company", "node")).getField("node").alias("centre"))
    rays = stored(members.join(centre, "bucket").where("node != centre"), "rays")
    return _pairs(rays, "node", "centre"), rays.where("members > 2").select("bucket", "node")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _shingle_lists(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                grams, first = shingle_sets(chunk.column("text"), shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([chunk.column("text_key"), lists], ["node", "grams"])
    return run


def _texts_of(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """(text_key, text), one row for each key of ``wanted`` (text_key)."""
    return keyed.select("text_key", "text").join(broadcast_if_small(wanted, label="wanted texts"), "text_key",
                                                 "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))


def _across_components(keyed: DataFrame, rest: DataFrame, groups: DataFrame, shingle_words: int,
                       percent: int) -> DataFrame:
    """Every pair (a, b) of different components that may be alike enough, among the members of
    those buckets of ``rest`` (bucket, node) that hold more than one component."""
    placed = rest.join(broadcast_if_small(groups, label="components"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    nodes = stored(placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "open-nodes")

    texts = _texts_of(keyed, nodes.select(F.col("node").alias("text_key")))
    grams = stored(texts.mapInArrow(_shingle_lists(shingle_words), "node long, grams array<long>").select(
        "node", F.size("grams").cast("long").alias("size"), F.explode("grams").alias("gram")), "open-shingles")
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # Shingles of one member only come first in the order, and lead to nobody.
    ordered = grams.join(shared, "gram").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("grams"))
    left = F.size("grams") - F.col("place")  # shingles from this one on
    early = stored(ordered.select("node", "size", "grams", F.posexplode("grams.gram").alias("place", "gram"))
                   .where(left * 100 >= F.col("size") * percent)
                   .select("gram", "node", "size", left.cast("long").alias("left")).join(nodes, "node"), "early-shingles")

    # Two sets need so many shingles in common that this many must be left in each.
    def enough(left: str, size: str, other: str) -> Column:
        return F.col(left) * (100 + percent) >= (F.col(size) + F.col(other)) * percent
    meeting = early.groupBy("gram", "component").agg(F.min("size").alias("least"), F.count(F.lit(1)).alias("n")).groupBy(
        "gram").agg(F.min("least").alias("least"), F.max(F.struct("n", "component")).getField("component").alias("main"),
                    F.count(F.lit(1)).alias("components")).where("components > 1")
    met = stored(early.join(meeting, "gram").where(enough("left", "size", "least")), "met-shingles")
    ours, theirs = (met.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "left", "component", "main")))
                    for side in "ab")
    pairs = ours.where("component_a != main_a").join(theirs, "gram").where("component_a != component_b").where(
        enough("left_a", "size_a", "size_b") & enough("left_b", "size_b", "size_a"))
    return _pairs(pairs, "node_a", "node_b")


def _links(keyed: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` of text keys whose texts in ``keyed`` are alike enough."""
    texts = _texts_of(keyed, pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct())
    both = (pairs.join(texts.withColumnRenamed("text_key", "a"), "a")
            .join(texts.select(F.col("text_key").alias("b"), F.col("text").alias("other_text")), "b"))
    return stored(both.mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept), one row per row of ``docs``.

    Two documents are linked if their sets of ``shingle_words``-word shingles (A-Z
    lower-cased) share at least ``percent`` % of their union; ``component_id`` is the
    smallest doc_id that links lead to. ``text_key`` is ``xxhash64(text)``. Null, empty
    and blank texts are linked with nothing. ``kept`` marks the document that names its
    component. A row without a doc_id is kept unless a document with one is linked to
    it; rows that repeat a kept doc_id and text are all marked.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stored(keyed.mapInArrow(_sign(shingle_words), "doc_id long, text_key long, n_shingles long, "
                                                           "shingles binary, bands array<long>"), "signatures")
    # One node per distinct shingle set; its least text key names it.
    nodes = stored(signed.where("n_shingles > 0").groupBy("shingles").agg(
        F.min("text_key").alias("node"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "nodes")
    pairs, rest = candidate_stars(nodes)
    links = _links(keyed, stored(pairs, "candidates"), shingle_words, percent)
    groups = connected_components(links)
    across = stored(_across_components(keyed, rest, groups, shingle_words, percent), "candidates")
    if not across.isEmpty():
        groups = connected_components(links.union(_links(keyed, across, shingle_words, percent)))

    grouped = nodes.select("shingles", "node", "first_id").join(
        broadcast_if_small(groups, label="components"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(least, "component", "left").select("shingles", "component_id")
    result = signed.select("doc_id", "text_key", "n_shingles", "shingles").join(found, "shingles", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "text_key", "n_shingles", own.alias("component_id"),
                         F.col("doc_id").eqNullSafe(own).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, all columns as they were."""
    out = near_duplicates(docs, shingle_words, percent).where("not kept").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("text")).distinct()
    rows = packed(docs, id=F.col("doc_id"), text=F.xxhash64("text"))
    out = broadcast_if_small(stored(out, "near-copies"), label="near copies")
    return rows.join(out, rows.id.eqNullSafe(out.id) & (rows.text == out.text), "left_anti").select("row.*")
