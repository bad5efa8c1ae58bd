"""Epoch-second text to numbers, readable times and calendar days (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, with surrounding white space allowed.
EPOCH_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

SECONDS_PER_DAY = 86400

# First and last second of years 1 and 9999, the range a calendar date can hold.
MIN_CALENDAR_EPOCH = -62135596800
MAX_CALENDAR_EPOCH = 253402300799


def parse_epoch(text: Column | str) -> Column:
    """Epoch seconds as bigint, or null unless the text is a signed 64-bit integer.

    Leading zeros do not matter (``007`` is 7). Decimals, exponents, inner blanks
    and non-ASCII digits give null, and so do values that overflow 64 bits.
    """
    text = F.col(text) if isinstance(text, str) else text
    plain = text.try_cast("bigint")
    # Most texts are what the number itself would be written as; only others need the pattern.
    return F.when(plain.cast("string") == text, plain).otherwise(
        F.regexp_extract(text, EPOCH_TEXT, 1).try_cast("bigint"))


def epoch_to_text(epoch: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC for every job)."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.from_unixtime(epoch, "yyyy-MM-dd HH:mm:ss")


def epoch_day(epoch: Column | str) -> Column:
    """The UTC calendar day of an epoch, by integer arithmetic; null outside years 1-9999."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    days = ((epoch - F.pmod(epoch, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    in_range = epoch.between(MIN_CALENDAR_EPOCH, MAX_CALENDAR_EPOCH)
    return F.when(in_range, F.date_from_unix_date(days))


def epoch_hour_of_day(epoch: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    return (F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def days_since(day: Column | str, as_of) -> Column:
    """Whole calendar days from ``day`` to ``as_of``; time of day is ignored."""
    day = F.col(day) if isinstance(day, str) else day
    return F.datediff(F.lit(as_of), day)
