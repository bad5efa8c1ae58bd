"""Language identification by compression.

A text is compressed once with each language's dictionary, which is raw text of that
language. The dictionary with the most in common with the text makes it smallest. Texts
are cut into blocks, each compressed on its own, so that a long text keeps leaning on the
dictionary and not on itself. A-Z count as lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK_BYTES = 4096
# Matches of four bytes count, as words of a language share no longer ones.
SETTINGS = dict(window_log=18, hash_log=17, chain_log=17, search_log=3, min_match=4,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False)

# Bounds of the sample behind the dictionaries: documents per language, characters of each, and bytes of all.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 2048
DICTIONARY_BYTES = 1 << 18

# How many bits of evidence one bit of difference in size counts for, in the confidence.
EVIDENCE = 0.05

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text for each value of ``lang``, from (text, lang) rows where both are known.

    A language gives at most SAMPLE_DOCUMENTS documents, chosen by a hash of the text,
    and SAMPLE_CHARS characters of each.
    """
    mark = F.xxhash64("text")
    known = labelled.where("lang is not null and length(trim(text)) > 0").select(
        "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), mark.alias("mark"))
    first = Window.partitionBy("lang").orderBy("mark", "text")
    picked = known.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= SAMPLE_DOCUMENTS)
    samples: dict[str, list[bytes]] = {}
    for row in picked.orderBy("lang", "rank").collect():
        samples.setdefault(row.lang, []).append(row.text.encode().lower())
    return {lang: b"\n".join(texts)[:DICTIONARY_BYTES] for lang, texts in samples.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """(doc_id, lang, nearest, margin, score) for each row of ``docs`` (doc_id, text).

    ``nearest`` is the language whose dictionary makes the text smallest (the first by
    name of equals); ``margin`` the share by which the next one is larger; ``score``, 0 to
    1, the confidence in ``nearest``. ``lang`` is ``nearest``, or ``und`` if the margin is
    below ``min_margin``. A null text or one without a letter is ``und`` in both, with
    margin and score 0. Without dictionaries every text is.
    """
    names = sorted(dictionaries)
    if not names:
        return docs.select("doc_id", *(F.lit(UNKNOWN).alias(c) for c in ("lang", "nearest")),
                           *(F.lit(0.0).alias(c) for c in ("margin", "score")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers, settings = [], zstandard.ZstdCompressionParameters(**SETTINGS)
        for name in names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            packers.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress)
        for batch in batches:
            found = []
            for value in batch.column("text").cast(pa.large_binary()):
                text = value.as_py()
                if text is None or not has_letter(text):
                    found.append((UNKNOWN, UNKNOWN, 0.0, 0.0))
                    continue
                text = text.lower()
                blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
                sizes = np.array([sum(len(pack(block)) for block in blocks) for pack in packers], dtype=float)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
                score = float(1 / (1 + np.exp2(-8 * EVIDENCE * (others - sizes[best])).sum()))
                found.append((names[best] if margin >= min_margin else UNKNOWN, names[best], margin, score))
            lang, nearest, margins, scores = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(nearest, pa.string()),
                 pa.array(margins, pa.float64()), pa.array(scores, pa.float64())],
                ["doc_id", "lang", "nearest", "margin", "score"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang string, nearest string, margin double, score double")
