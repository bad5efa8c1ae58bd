"""Declared schemas of every input and of the records passed between layers.

Schemas are always declared, never inferred: the log and the category file are
headerless text, and live messages bind to a fixed seven-field record.
"""

from pyspark.sql import types as T

_S = T.StringType()

# The five text fields of a raw behaviour log row.
BEHAVIOR_RAW = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("item_id", _S),
    T.StructField("category_id", _S),
    T.StructField("behavior_type", _S),
    T.StructField("behavior_timestamp", _S),
])

CATEGORY_RAW = T.StructType([T.StructField("code", _S), T.StructField("name", _S)])

# One message of the live behaviour topic, as a consumer reads it.
LIVE_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", _S),
    T.StructField("value", _S),
])

# The behaviour record carried by a live message.
BEHAVIOR_RECORD = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("item_id", _S),
    T.StructField("category_id", _S),
    T.StructField("pv_val", T.BooleanType()),
    T.StructField("fav_val", T.BooleanType()),
    T.StructField("cart_val", T.BooleanType()),
    T.StructField("buy_val", T.BooleanType()),
])

SUBMISSION = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("user_id", _S),
    T.StructField("item_id", _S),
    T.StructField("category_id", _S),
    T.StructField("pv", _S),
    T.StructField("fav", _S),
    T.StructField("cart", _S),
    T.StructField("buy", _S),
])

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("category", _S),
    T.StructField("user_id", _S),
])

SERVING_CELL = T.StructType([
    T.StructField("store_table", _S),
    T.StructField("row_key", _S),
    T.StructField("column", _S),
    T.StructField("cell_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

ITEM_PRICE = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("item_id", _S),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("price_cents", T.LongType()),
])

# The four behaviour counters, in the order every table carries them.
COUNTERS = ("pv", "fav", "cart", "buy")

# The seven recency/frequency score columns of the user profile, in order.
SCORE_COLUMNS = ("R", "R_rank", "R_score", "F", "F_rank", "F_score", "score")

SCORE_TYPES = {
    "R": T.IntegerType(), "R_rank": T.IntegerType(), "R_score": T.IntegerType(),
    "F": T.LongType(), "F_rank": T.IntegerType(), "F_score": T.IntegerType(),
    "score": T.IntegerType(),
}
