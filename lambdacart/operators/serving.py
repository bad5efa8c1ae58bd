"""The serving side: keyed snapshots, batch-plus-live views, lookups and store cells.

Serving tables hold one row per key. Publishing replaces the rows of listed keys
and keeps the others; live increments are kept in their own table and added on
read, so rebuilding the batch side never loses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.functions.cells import (
    decode_counter, decode_decimal_text, encode_counter, encode_decimal_text,
)
from lambdacart.functions.display import display_value
from lambdacart.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from lambdacart.schemas import COUNTERS, SCORE_COLUMNS, SCORE_TYPES

CATEGORY_TABLE = "category_behavior_sum"
USER_TABLE = "user_behavior_count_score"

# Store layout of the two serving tables: key column and column family.
STORE_LAYOUT = {
    CATEGORY_TABLE: ("category_desc", "behaviorSum", COUNTERS),
    USER_TABLE: ("user_id", "info", COUNTERS + SCORE_COLUMNS),
}

VALUE_COLUMNS = COUNTERS + SCORE_COLUMNS


def publish_keyed(new: DataFrame, key: str, previous: DataFrame | None = None,
                  origin: bool = False) -> DataFrame:
    """One row per key: keys in ``new`` take their new row whole, other keys of
    ``previous`` keep theirs. No key is deleted. ``origin`` adds which side won."""
    cols = new.columns
    fresh = new.withColumn("origin", F.lit("new")) if origin else new
    if previous is None:
        return fresh
    kept = previous.select(*cols).join(new.select(key), key, "left_anti")
    if origin:
        kept = kept.withColumn("origin", F.lit("previous"))
    return fresh.unionByName(kept)


def merge_serving_view(base: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Batch counters plus live increments by key; a missing side counts 0.

    Deltas are summed per key first, so the full outer join is one-to-one. Other
    columns of ``base`` (the scores) pass through unchanged, null for keys that
    only the deltas have.
    """
    sums = deltas.groupBy(key).agg(*[F.sum(c).alias(f"_d_{c}") for c in COUNTERS])
    joined = base.join(sums, key, "full")
    added = {c: (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).cast("bigint")
             for c in COUNTERS}
    others = [c for c in base.columns if c != key and c not in COUNTERS]
    return joined.select(key, *[added[c].alias(c) for c in COUNTERS], *others)


def _nonempty(c: str) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


# A category view row beyond its name: four counters and row overhead.
VIEW_ROW_EXTRA_BYTES = 8 * len(COUNTERS) + 8


def category_view_side(category_view: DataFrame, cmap: DataFrame | None,
                       max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The category view for a join, broadcast when small enough. The view has at
    most one row per name of the category map (live events only apply to mapped
    codes), so measuring the map bounds the view without computing it twice."""
    return broadcast_if_small(category_view, max_broadcast_bytes, "category view", measured=cmap,
                              extra_bytes_per_row=VIEW_ROW_EXTRA_BYTES)


def lookup_category(category_view: DataFrame, name: str) -> DataFrame:
    """The four counters of one category name (exact text); no row when unknown.
    The view is written sorted by name, so the filter skips row groups."""
    return category_view.where(F.col("category_desc") == F.lit(name)).select("category_desc", *COUNTERS)


def lookup_user(user_view: DataFrame, user_id: str) -> DataFrame:
    """Counters and scores of one user id (exact text); no row when unknown."""
    return user_view.where(F.col("user_id") == F.lit(user_id)).select("user_id", *VALUE_COLUMNS)


def lookup_categories(requests: DataFrame, category_view: DataFrame, cmap: DataFrame | None = None,
                      max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Counters for every distinct category name asked for; null when unknown.
    Matching is exact text."""
    names = requests.where(_nonempty("category")).select("category").distinct()
    view = category_view.select(F.col("category_desc").alias("category"), *COUNTERS)
    return names.join(category_view_side(view, cmap, max_broadcast_bytes), "category", "left")


def lookup_users(requests: DataFrame, user_view: DataFrame) -> DataFrame:
    """Counters and scores for every distinct user id asked for; null when unknown.
    The user view grows with the users, so this is a shuffle join that adaptive
    execution may turn into a broadcast at run time."""
    ids = requests.where(_nonempty("user_id")).select("user_id").distinct()
    return ids.join(user_view.select("user_id", *VALUE_COLUMNS), "user_id", "left")


def route_requests(requests: DataFrame) -> DataFrame:
    """route: category when a category name is given, else user when a user id is,
    else none; lookup_key is the text used."""
    route = (F.when(_nonempty("category"), F.lit("category"))
             .when(_nonempty("user_id"), F.lit("user")).otherwise(F.lit("none")))
    key = F.when(route == "category", F.col("category")).when(route == "user", F.col("user_id"))
    return requests.select("request_id", route.alias("route"), key.alias("lookup_key"))


def answer_search_requests(requests: DataFrame, category_view: DataFrame, user_view: DataFrame,
                           cmap: DataFrame | None = None,
                           max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One answer per request: the category view's counters, or the user view's
    counters and scores, or nulls. Only requests for users meet the user view, so
    those without a user id never gather under one empty key."""
    routed = route_requests(requests)
    cat = category_view_side(category_view.select(F.col("category_desc").alias("lookup_key"), *COUNTERS),
                             cmap, max_broadcast_bytes)
    usr = user_view.select(F.col("user_id").alias("lookup_key"), *VALUE_COLUMNS)
    columns = ["request_id", "route", "lookup_key", *VALUE_COLUMNS]
    for_users = routed.where("route = 'user'").join(usr, "lookup_key", "left").select(*columns)
    for_categories = routed.where("route = 'category'").join(cat, "lookup_key", "left")
    return for_users.unionByName(for_categories, allowMissingColumns=True).unionByName(
        routed.where("route = 'none'"), allowMissingColumns=True).select(*columns)


def format_report(answers: DataFrame) -> DataFrame:
    """Each value as display text: zero as ' - ', null as '', else its digits."""
    return answers.select("request_id", "route", "lookup_key",
                          *[display_value(c).alias(c) for c in VALUE_COLUMNS])


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Store cells to typed wide rows, one per (store_table, row_key).

    Only the latest version of each (table, key, column) counts. One aggregation
    per key picks, for each known qualifier, the value with the latest time
    (``max_by`` over times masked to that qualifier), then decodes it: counters
    from 8-byte big-endian integers, scores from decimal text.
    """
    qualifier = F.substring(F.col("column"), F.instr("column", ":") + 1, F.length("column"))
    c = cells.withColumn("_q", qualifier)
    latest = [F.max_by(F.col("value"), F.when(F.col("_q") == q, F.col("cell_time"))).alias(q)
              for q in VALUE_COLUMNS]
    # Every key gets a row, even one whose cells are all of other qualifiers.
    rows = c.groupBy("store_table", "row_key").agg(*latest)
    decoded = [decode_counter(q).alias(q) for q in COUNTERS]
    decoded += [decode_decimal_text(q, SCORE_TYPES[q].simpleString()).alias(q) for q in SCORE_COLUMNS]
    return rows.select("store_table", "row_key", *decoded)


def rows_to_cells(df: DataFrame, store_table: str) -> DataFrame:
    """Wide rows to store cells; a null value gives no cell."""
    key, family, columns = STORE_LAYOUT[store_table]
    present = [c for c in columns if c in df.columns]
    entries = [F.struct(F.lit(f"{family}:{c}").alias("column"),
                        (encode_counter(c) if c in COUNTERS else encode_decimal_text(c)).alias("value"))
               for c in present]
    cells = df.select(F.col(key).alias("row_key"), F.explode(F.array(*entries)).alias("cell"))
    return cells.where(F.col("cell.value").isNotNull()).select(
        F.lit(store_table).alias("store_table"), "row_key",
        F.col("cell.column").alias("column"), F.col("cell.value").alias("value"))


def decoded_snapshot(cells: DataFrame, store_table: str) -> DataFrame:
    """The decoded rows of one serving table, keyed by its own key column."""
    key, _, columns = STORE_LAYOUT[store_table]
    rows = cells_to_rows(cells.where(F.col("store_table") == store_table))
    return rows.select(F.col("row_key").alias(key), *columns)
