"""Subword ids against the SentencePiece library and against merging itself."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lambdacart.llm import subwords
from tests.llm import corpus

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no vocabulary")
# Made-up texts with runs of blanks, characters without a piece, control characters and marks that look special.
ODD = ["", " ", "  a", "▁x▁▁y", "\0a", "\t\n x", "x" * 3000, "漢字テスト한국어😀", " " * 47 + "a", "a" + " " * 31, "<s> </s> <0x41>"]


def random_texts(n):
    rng = random.Random(5)
    alphabets = ("abcdeéß xyz  ▁\t\nthein漢の1239.,-😀", "theinoras")
    return ["".join(rng.choice(alphabets[i % 2]) for _ in range(rng.randint(1, 60))) for i in range(n)]


def test_ids_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = subwords.Encoder(subwords.read_vocabulary(MODEL))
    for text in ODD + random_texts(3000):
        assert encoder.encode(text) == library.encode(text), repr(text)


def test_cuts_equal_merging():
    encoder = subwords.Encoder(subwords.read_vocabulary(MODEL))
    for text in random_texts(600)[1::2]:
        assert encoder.cut(text) == encoder.merge(text)


def test_tables_round_trip(spark):
    vocabulary = subwords.read_vocabulary(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, None, None, None) for i, t in enumerate(ODD)] + [(None, None, None, None, None)] + corpus.rows()
    docs = corpus.frame(spark, rows).withColumn("ids", F.lit("mine"))
    got = subwords.decode_ids(subwords.encode_texts(docs, vocabulary), vocabulary).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(r.text for r in got) == sorted(t.replace("▁", " ") for t in texts)
    assert sorted(list(r.ids) for r in got) == sorted(library.encode(texts))
    assert subwords.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_decoding_odd_ids(spark):
    vocabulary = subwords.read_vocabulary(MODEL)
    byte, word = vocabulary.byte_ids, vocabulary.ids["▁the"]
    rows = [(1, [word, word]), (2, []), (3, None), (4, [10 ** 6, word, -1, None]), (5, [byte[0xC3], word]), (6, [byte[65]])]
    got = subwords.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "the the", 2: "", 3: "", 4: " the", 5: "\ufffd the", 6: "A"}


def test_other_models_are_refused(tmp_path):
    path = tmp_path / "empty.model"
    path.write_bytes(b"")
    with pytest.raises(ValueError):
        subwords.read_vocabulary(str(path))
