"""Join helpers: broadcast a side only after measuring it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Largest side, in bytes of column data, that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20

_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4,
                T.DateType: 4, T.FloatType: 4}


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Exact row count and column-data size of ``df``, in one aggregation.

    Strings and binaries count their byte length; every other value 8 bytes
    (4 or fewer for narrow types), plus 8 bytes of overhead per row.
    """
    parts = [F.lit(8)]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED_WIDTH.get(type(field.dataType), 8)))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size.cast("long")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       label: str = "side", measured: DataFrame | None = None,
                       extra_bytes_per_row: int = 0, decision: bool | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its measured size is within ``max_bytes``; otherwise
    ``df`` unchanged, so the join shuffles (and adaptive execution may still pick
    a broadcast or split skewed keys).

    ``measured`` is a cheaper frame known to be at least as large as ``df`` (for
    example the category map for a table keyed by category name); it is measured
    instead, so that ``df`` is not computed twice, and ``extra_bytes_per_row``
    covers columns ``df`` has beyond it. A ``decision`` made earlier skips the
    measurement.
    """
    if decision is not None:
        return F.broadcast(df) if decision else df
    rows, size = measured_bytes(measured if measured is not None else df)
    size += extra_bytes_per_row * rows
    if size <= max_bytes:
        log.info("broadcasting %s: %d rows, %d bytes", label, rows, size)
        return F.broadcast(df)
    log.info("not broadcasting %s: %d rows, %d bytes > %d", label, rows, size, max_bytes)
    return df


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                   extra_bytes_per_row: int = 0) -> bool:
    """Whether ``df`` (plus ``extra_bytes_per_row`` per row) is small enough to broadcast."""
    rows, size = measured_bytes(df)
    return size + extra_bytes_per_row * rows <= max_bytes


# Generated rows are produced in chunks of this many, so a huge count never
# becomes one huge array in one task.
EXPAND_CHUNK = 1 << 20


def explode_range(df: DataFrame, count_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Each row repeated once for every value 1..count of ``count_col`` (in
    ``out_col``). Rows are first split into chunks of at most EXPAND_CHUNK values,
    spread round-robin, then each chunk is expanded."""
    n = F.col(count_col).cast("bigint")
    last_chunk = F.floor((n - 1) / F.lit(EXPAND_CHUNK))
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    lo = F.col("_chunk") * EXPAND_CHUNK + 1
    hi = F.least(n, (F.col("_chunk") + 1) * EXPAND_CHUNK)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.withColumn("_lo", lo).withColumn("_hi", hi).repartition(parts)
    return (spread.withColumn(out_col, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
            .drop("_chunk", "_lo", "_hi"))
