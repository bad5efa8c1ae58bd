"""A small made-up corpus with copies, edited copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "er", "on", "sh", "wh", "ly", "and"], "de": ["sch", "ei", "ch", "keit", "und", "ver"]}


def sentence(rng: random.Random, words: int, lang: str = "en") -> list[str]:
    parts = SYLLABLES[lang]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words)]


def rows(seed: int = 1, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = []
    for i in range(n):
        kind = i % 8
        words = sentence(rng, rng.choice([3, 30, 80, 200]), "de" if kind == 5 else "en")
        if kind == 1 and texts:
            words = texts[rng.randrange(len(texts))].split()
        elif kind == 2 and texts:
            words = texts[rng.randrange(len(texts))].split()
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = "edited"
        elif kind == 3:
            at = rng.randrange(len(words))
            words = words[:at] + passage[:rng.choice([15, 25, 60])] + words[at:]
        elif kind == 4:
            words = words + words
        texts.append(" ".join(words))
    texts += ["", " \t\n", "one", "One", "é à  x\ty\x0bz", "the " * 400, "x" * 5000]
    out = [(i, t, "de" if i % 8 == 5 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t))
           for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [(len(texts), None, None, "s0", None)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(5)
