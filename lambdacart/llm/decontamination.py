"""Benchmark questions inside training documents, also with other numbers and names.

Texts become templates: numbers, units after them and capitalised words turn into typed
placeholders. Runs of WINDOW template words are joined by hash. A question is also looked
for as it reads inside a longer sentence or in lower case, where fewer words are capitalised. What the
placeholders stand for is then compared: on one alignment of question and document, most
values that the question repeats must have become one value of the document each. Otherwise
the match is put down to a common phrase, and only what matches word for word counts.

Within a list of numbers, units or names every word stands for itself, since any such list
would otherwise match any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.llm.tables import WHITE_SPACE, packed, stored
from lambdacart.operators.joins import broadcast_if_small

WINDOW = 8
# So many words of an item in one place of a text are a leak, however long the item is.
EXCERPT = 13
# Alignments at most this many words apart are one place: words were put in or left out between them.
SLACK = 3
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"  # private characters, which no text should hold
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s min h sec second seconds minute minutes hour hours day days "
         "week weeks month months year years meter meters metre metres mile miles gram grams pound pounds liter "
         "liters litre litres dollar dollars euro euros cent cents percent degree degrees").split()

CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}'’-]*(?=[.!?]*(?:\s|$))"
ANYWHERE, IN_SENTENCE, NOWHERE = rf"(?<!\S){CAPITALISED}", rf"(?<=[^\s.!?]\s){CAPITALISED}", None

# In turn: pattern and replacement. None joins or splits words, so places stay the same.
TEMPLATE = [
    (r"(?<=\S)[.,;:!?\"')\]]+(?=\s|$)(?<![.!?])|(?<!\S)[\"'(\[]+(?=\S)", ""),
    (r"[$€£+-]?\d[\d.,:/]*%?(?!\S*\p{L})", NUMBER),
    (rf"(?<={NUMBER}\s)(?:{'|'.join(UNITS)})(?=[.!?]*(?:\s|$))", UNIT),
]
SENTENCE_ENDS = r"(?<=\S)[.!?]+(?=\s|$)"
SPACES = r"[\x20\x09-\x0D]+"


def _trimmed(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def template_words(text: Column, names: str | None = ANYWHERE) -> Column:
    rules = [*TEMPLATE, *([(names, NAME)] if names else []), (SENTENCE_ENDS, "")]
    marked = reduce(lambda t, rule: F.regexp_replace(t, *rule), rules, _trimmed(text))
    return F.split(F.lower(marked), SPACES)


def template_windows(text: Column, names: str | None = ANYWHERE) -> Column:
    """Hashes of all runs of WINDOW template words, in order; none for shorter texts."""
    def run(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
            *(F.get(hashes, i + j) for j in range(WINDOW)))))
    # One-element arrays bind words and hashes to a name, so they are worked out once.
    bound = F.array(F.struct(template_words(text, names).alias("words"), F.split(_trimmed(text), SPACES).alias("written")))
    hashed = F.transform(bound, lambda b: F.transform(b["words"], lambda word, at: F.xxhash64(
        F.when(_in_list(b["words"], at), _plain(F.get(b["written"], at))).otherwise(word))))
    return F.get(F.transform(hashed, run), F.lit(0))


def _in_list(words: Column, at: Column) -> Column:
    """Whether the word and two on either side of it are placeholders."""
    return reduce(Column.__and__, (F.get(words, at + step).isin(NUMBER, UNIT, NAME) for step in (0, 1, -1, 2, -2)))


def _plain(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))


def plain_words(text: Column) -> Column:
    """Words in lower case without the punctuation around them, at the places of ``template_words``."""
    return F.transform(F.split(_trimmed(text), SPACES), _plain)


def _covered(starts: str | Column, length: int) -> Column:
    """Places in the item that runs of ``length`` words cover."""
    return F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + length - 1))))


def _verbatim(length: int) -> Column:
    """The ``starts`` from which ``length`` words are the same in item and text."""
    def run(words: str, at: Column) -> Column:
        return F.slice(words, at + 1, F.lit(length))
    return F.filter("starts", lambda at: (run("asked", at) == run("said", at + F.col("shift")))
                    & (F.size(run("asked", at)) == length))


def _sound() -> Column:
    """Whether most values that the item repeats became one value each. A number counts
    together with the word after it: 2 apples and 2 days may become 3 apples and 5 days."""
    def value(at: Column) -> Column:
        counted = F.when(F.get("kinds", at) == NUMBER, F.get("asked", at + 1))
        return F.concat_ws(" ", F.get("asked", at), counted)
    slots = F.filter("places", lambda at: F.get("kinds", at).isin(NUMBER, UNIT, NAME))
    values = F.size(F.array_distinct(F.transform(slots, value)))
    became = F.size(F.array_distinct(F.transform(slots, lambda at: F.struct(
        value(at), F.get("said", at + F.col("shift"))))))
    return 2 * (became - values) < F.greatest(F.size(slots) - values, F.lit(1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """(text_key, item_id, share): benchmark items found in texts, by ``xxhash64(text)``.

    ``share`` is the part of the item's windows that the text has. It is at least ``min_share``,
    unless the text has EXCERPT words of the item in one place.
    Items shorter than WINDOW words are too short to tell and never match.
    """
    items = benchmark.select("item_id", F.col("text").alias("item"), F.explode(F.array(*(
        template_windows(F.col("text"), names) for names in (ANYWHERE, IN_SENTENCE, NOWHERE)))).alias("windows"))
    items = items.where("windows is not null")
    wanted = stored(items.select("item_id", F.size("windows").alias("size"), F.posexplode("windows").alias(
        "item_at", "window")).distinct(), "benchmark-windows")
    items = items.select("item_id", "item").distinct()
    seen = docs.select(F.xxhash64("text").alias("text_key"),
                       F.posexplode(template_windows(F.col("text"))).alias("at", "window"))
    found = seen.join(broadcast_if_small(wanted, label="benchmark windows"), "window")
    matches = stored(found.select("text_key", "item_id", "size", "at", "item_at").distinct(), "matches")

    spread = F.max("item_at") - F.min("item_at") + WINDOW
    share = F.count_distinct("item_at") / F.col("size")
    pairs = stored(matches.groupBy("text_key", "item_id", "size").agg(share.alias("share"), spread.alias("spread"))
                   .where((F.col("share") >= min_share) | (F.col("spread") >= EXCERPT))
                   .select("text_key", "item_id"), "leak-candidates")

    # The words behind the placeholders, for candidates only: one row for each alignment.
    keys = broadcast_if_small(pairs.select("text_key").distinct(), label="candidate texts")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(keys, "text_key", "left_semi").groupBy(
        "text_key").agg(F.first("text").alias("text")).select("text_key", plain_words(F.col("text")).alias("said"))
    asked = items.select("item_id", plain_words(F.col("item")).alias("asked"),
                         template_words(F.col("item")).alias("kinds"))
    aligned = matches.join(pairs, ["text_key", "item_id"]).groupBy(
        "text_key", "item_id", "size", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_list("item_at").alias("starts"))
    read = aligned.join(texts, "text_key").join(broadcast_if_small(asked, label="benchmark words"), "item_id")
    same = F.filter("places", lambda at: F.get("asked", at) == F.get("said", at + F.col("shift")))
    trusted = read.withColumn("places", _covered("starts", WINDOW)).withColumn("sound", _sound()).select(
        "text_key", "item_id", "size", "shift",
        F.when(F.col("sound"), F.col("starts")).otherwise(_verbatim(WINDOW)).alias("starts"),
        F.when(F.col("sound"), same).otherwise(_covered(_verbatim(EXCERPT), EXCERPT)).alias("same"))
    place = Window.partitionBy("text_key", "item_id").orderBy("shift").rangeBetween(0, SLACK)
    excerpts = trusted.withColumn("excerpt", F.size(F.array_distinct(F.flatten(F.collect_list("same").over(place)))))
    return excerpts.groupBy("text_key", "item_id", "size").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("found"),
        F.max("excerpt").alias("excerpt")).select(
        "text_key", "item_id", (F.col("found") / F.col("size")).alias("share"), "excerpt").where(
        (F.col("share") >= min_share) | (F.col("excerpt") >= EXCERPT)).drop("excerpt")


def leaked_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share) for each document and each benchmark item it holds."""
    leaks = stored(find_leaks(docs, benchmark, min_share), "leaks")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(
        broadcast_if_small(leaks, label="leaks"), "text_key").drop("text_key")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns as they were."""
    leaked = stored(find_leaks(docs, benchmark, min_share).select("text_key").distinct(), "leaks")
    return packed(docs, text_key=F.xxhash64("text")).join(
        broadcast_if_small(leaked, label="leaked texts"), "text_key", "left_anti").select("row.*")
