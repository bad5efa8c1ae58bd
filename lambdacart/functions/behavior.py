"""Behaviour types and the counters built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lambdacart.schemas import COUNTERS


def is_behavior(kind: str, col: str = "behavior_type") -> Column:
    """Exact, case-sensitive match: ``PV`` or ``buy `` are not ``pv`` or ``buy``."""
    return F.col(col) == F.lit(kind)


def behavior_counts(col: str = "behavior_type") -> list[Column]:
    """pv, fav, cart and buy as counts of rows of exactly that type.

    Other types count nowhere. As aggregates they combine map-side before any
    shuffle, which absorbs heavy keys.
    """
    return [F.count_if(is_behavior(kind, col)).alias(kind) for kind in COUNTERS]


def behavior_indicators(df, col: str = "behavior_type"):
    """One 0/1 column per behaviour."""
    return df.withColumns({kind: is_behavior(kind, col).cast("int") for kind in COUNTERS})


def flag_counts(prefix_flags: dict[str, str] | None = None) -> list[Column]:
    """Sums of boolean flags as bigint counters (pv from pv_val, and so on)."""
    flags = prefix_flags or {kind: f"{kind}_val" for kind in COUNTERS}
    return [F.sum(F.col(flag).cast("long")).alias(kind) for kind, flag in flags.items()]
