"""Web form submissions to behaviour records and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.functions.messages import encode_message
from lambdacart.schemas import COUNTERS

ID_FIELDS = ("user_id", "item_id", "category_id")


def validate_submissions(df: DataFrame) -> DataFrame:
    """Submissions whose three ids are non-empty; blanks count as given."""
    cond = F.lit(True)
    for c in ID_FIELDS:
        cond = cond & F.coalesce(F.length(c) > 0, F.lit(False))
    return df.where(cond)


def normalize_submissions(df: DataFrame) -> DataFrame:
    """Valid submissions as records: a checkbox is true when any text was sent,
    even '0' or 'false'."""
    flags = [F.coalesce(F.length(c) > 0, F.lit(False)).alias(f"{c}_val") for c in COUNTERS]
    return validate_submissions(df).select("submission_id", *ID_FIELDS, *flags)


def encode_events(records: DataFrame, key: str = "submission_id") -> DataFrame:
    """One compact JSON message per record, fields in record order."""
    return records.select(key, encode_message().alias("value"))
