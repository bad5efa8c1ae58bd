"""Display text for looked-up values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a zero counter or score is shown: a dash padded by one space on each side.
ZERO_TEXT = " - "


def display_value(c: Column | str) -> Column:
    """Zero shows as a dash, null as the empty string, else the decimal digits."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c == 0, F.lit(ZERO_TEXT))
            .when(c.isNull(), F.lit(""))
            .otherwise(c.cast("string")))
