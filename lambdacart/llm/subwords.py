"""Subword ids of whole texts, exactly as a trained SentencePiece BPE model gives them, and back.

Merging pieces one by one is slow on long words, so a word is cut from the left instead: at
each place the longest piece that starts there, found by an Aho-Corasick automaton, then
shorter ones. Two neighbouring pieces are compatible if merging their joined text gives the
same two pieces again. A place from which no piece goes on is marked in a bitfield, given
up, and never tried again. The one cut whose neighbours are all compatible is what merging
would have produced.

Pieces hold blanks only at their start and no line breaks, so words are independent of each
other, and Python workers remember the ids of the words they have met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from lambdacart.llm.words import text_chunks

BLANK = "▁"  # stands for a space within pieces
# Words up to so many characters are remembered, and so many of them at a time.
KNOWN_WORD_CHARS = 64
KNOWN_WORDS = 1 << 18


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE model's pieces: ``ids`` and merge ``scores`` by text, and the ids of the 256
    single bytes, which spell characters that no piece has."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece ``.model`` file.

    Only BPE models that leave the text as it is, put one blank before it and spell unknown
    characters as bytes are supported; others raise ``ValueError``.
    """
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, model_format.ModelProto.SentencePiece
    plain = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    spelled = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    inner_blanks = any(BLANK in p.lstrip(BLANK) or (p.startswith(BLANK * 2) and p.strip(BLANK)) for p in plain)
    if (model.trainer_spec.model_type != model_format.TrainerSpec.BPE or rules.precompiled_charsmap or inner_blanks
            or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or len(spelled) != 256
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
        raise ValueError(f"not a plain BPE model with byte pieces: {path}")
    return Vocabulary({p: i for p, (i, _) in plain.items()}, {p: s for p, (_, s) in plain.items()},
                      [spelled[f"<0x{b:02X}>"] for b in range(256)])


class Encoder:
    """Ids of texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            if piece.strip(BLANK) or piece == BLANK:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self._longest_piece = max(map(len, vocabulary.ids))
        self._longest_run = max(len(p) for p in vocabulary.ids if not p.strip(BLANK))
        self._compatible: dict[tuple[str, str], bool] = {}
        ids = vocabulary.ids
        # For each piece, the next shorter one that it starts with.
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in ids), None) for p in ids}
        self._words: dict[str, tuple[int, ...]] = {}
        known = {c for p in ids for c in p}
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in known and c != " "))
        self._split = re.compile(f"[{alone}]|{BLANK}*[^{BLANK}{alone}]+|{BLANK}+").findall

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the merge rule itself: join the two neighbours whose
        joined piece scores best, the leftmost of equals, until none can be joined."""
        parts, scores = list(text), self.vocabulary.scores
        while True:
            joined = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (or, if that is empty, stand first)."""
        if len(self._compatible) >= KNOWN_WORDS:
            self._compatible.clear()
        fits = self._compatible[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return fits

    def _longest(self, word: str, at: int) -> str:
        """The longest piece at a place of the word; a character that no piece has stands alone."""
        end, piece = next(self.pieces.iter_long(word, at, min(at + self._longest_piece, len(word))), (0, ""))
        return piece if piece and end + 1 - len(piece) == at else word[at]

    def cut(self, word: str) -> list[str]:
        """The pieces of a word with at most one blank, which leads it."""
        compatible, shorter, size = self._compatible, self._shorter, len(word)
        out, at, before, piece = [], 0, "", self._longest(word, 0)
        dead = bytearray(size // 8 + 1)
        while True:
            while piece:
                end = at + len(piece)
                if not dead[end >> 3] >> (end & 7) & 1:
                    fits = compatible.get((before, piece))
                    if fits or fits is None and self._fits(before, piece):
                        break
                piece = shorter.get(piece)
            if piece:
                out.append(piece)
                if end == size:
                    return out
                at, before, piece = end, piece, self._longest(word, end)
            else:
                dead[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at, before = at - len(piece), out[-1] if out else ""

    def _blanks(self, n: int) -> list[str]:
        """Pieces of blanks merge last and from the left, so the longest one fills a run first."""
        most = self._longest_run
        return [BLANK * most] * (n // most) + self.merge(BLANK * (n % most))

    def _word_ids(self, word: str) -> tuple[int, ...]:
        rest = word.lstrip(BLANK)
        blanks = len(word) - len(rest)
        pieces = self.cut(word[blanks - 1:] if blanks else word) if rest else []
        if rest and blanks:  # the last blank belongs to the word if they merge
            blanks -= pieces[0] != BLANK
            pieces = pieces[pieces[0] == BLANK:]
        ids, spelled = self.vocabulary.ids, self.vocabulary.byte_ids
        out: list[int] = []
        for piece in (self._blanks(blanks) if blanks else []) + pieces:
            out += [ids[piece]] if piece in ids else [spelled[b] for b in piece.encode()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        if not text:
            return out
        known = self._words
        for word in self._split(BLANK + text.replace(" ", BLANK)):
            ids = known.get(word)
            if ids is None:
                ids = self._word_ids(word)
                if len(word) <= KNOWN_WORD_CHARS:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    known[word] = ids
            out += ids
        return out


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks of a Python worker, which share what it remembers."""
    return Encoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text): the ids of the whole text,
    without marks for its start or end. Null and empty texts have an empty list."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # some tens of thousands of pieces

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for chunk in text_chunks(batch):
                ids = [encoder.encode(text or "") for text in chunk.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(x) for x in ids])
                flat = np.fromiter((i for x in ids for i in x), dtype=np.int32, count=int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                    ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the column ``text`` that its column ``ids`` spells; a list that is null
    or empty spells an empty text. The blank that encoding puts before a text is taken off.
    Ids that the vocabulary lacks spell nothing, and bytes that are no UTF-8 a replacement mark."""
    spelling = [b""] * (1 + max([*vocabulary.ids.values(), *vocabulary.byte_ids]))
    for piece, i in vocabulary.ids.items():
        spelling[i] = piece.replace(BLANK, " ").encode()
    for value, i in enumerate(vocabulary.byte_ids):
        spelling[i] = bytes([value])
    size = len(spelling)
    # After the pieces, and one that spells nothing, come the same pieces as they begin a text.
    shared = encoded.sparkSession.sparkContext.broadcast([*spelling, b"", *(s.removeprefix(b" ") for s in spelling), b""])
    kept = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column("ids")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            ids = lists.flatten().fill_null(size).to_numpy(zero_copy_only=False)
            known = np.where((ids >= 0) & (ids < size), ids, size)
            known[ends[:-1][lengths > 0]] += size + 1
            spelled = pieces.take(pa.array(known))
            places = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[:len(known) + 1] if len(known) else np.zeros(1, np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(places[ends]), spelled.buffers()[2]])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [texts], [*kept, "text"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "text")
    return encoded.select(*(f"`{c}`" for c in kept)).mapInArrow(run, f"{schema}, text string")
