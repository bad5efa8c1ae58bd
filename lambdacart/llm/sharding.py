"""Contiguous shards of nearly equal byte size.

Rows are put in order by a range partitioning and written once. The byte totals of the
partitions, summed up in order, tell which partitions the equal cuts fall into, so
running sums over single rows are needed in those few partitions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.llm.tables import packed, stored
from lambdacart.operators.joins import broadcast_if_small


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for the row's end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_by_bytes(docs: DataFrame, n_shards: int, size: Column | None = None,
                   order_by: str = "doc_id") -> DataFrame:
    """``docs`` plus ``size``, ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the row's
    place in its shard, from 0 without gaps.

    Shards are contiguous in ``order_by`` (nulls first; ties in the order of size and
    row hash). A row belongs to the shard in whose byte range it starts, so each shard
    is off its equal share by at most one row. ``size`` must be positive; it defaults to
    ``byte_size()``. With fewer rows than shards, or one huge row, some shards are
    empty. Columns of ``docs`` with the three names are replaced.
    """
    docs = docs.withColumn("size", byte_size() if size is None else size).drop("shard", "slot")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("key"), F.col("bytes"), F.col("tie")]
    spread = packed(docs, key=F.col(order_by), bytes=F.col("size"),
                    tie=F.xxhash64(*(F.col(f"`{f.name}`") for f in docs.schema if f.dataType.typeName() != "map")))
    rows = stored(spread.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
                  .select("row", "bytes", F.spark_partition_id().alias("part"),
                          F.monotonically_increasing_id().alias("at")), "shards")

    # One row per partition: where its bytes start in the whole, and the shards it touches.
    in_order = Window.orderBy("part")
    totals = (rows.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.min("at").alias("at"),
                                       F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.sum("bytes").over(in_order) - F.col("bytes"))
              .withColumn("total", F.sum("bytes").over(Window.partitionBy())))

    def shard_at(offset: Column) -> Column:
        share = offset.cast("decimal(28,0)") * F.lit(n_shards).cast("decimal(9,0)") / F.col("total")
        return F.floor(share).cast("int")

    totals = totals.withColumn("shard", shard_at(F.col("start"))).withColumn(
        "last", shard_at(F.col("start") + F.col("bytes") - 1))
    whole = totals.where("shard = last").select("part", "shard", "at", "n")
    running = Window.partitionBy("part").orderBy("at")
    cut = (rows.select("part", "at", "bytes")
           .join(broadcast_if_small(totals.where("shard < last").select("part", "start", "total"),
                                    label="cut partitions"), "part")
           .withColumn("shard", shard_at(F.col("start") + F.sum("bytes").over(running) - F.col("bytes")))
           .groupBy("part", "shard").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("n")))
    runs = whole.unionByName(cut).withColumn(
        "slots", F.sum("n").over(Window.partitionBy("shard").orderBy("at")) - F.col("n"))

    # At most one run per partition and shard, so the side is small.
    side = broadcast_if_small(runs.select("part", "shard", "slots", F.col("at").alias("from"),
                                          (F.col("at") + F.col("n")).alias("to")), label="shard runs")
    placed = rows.join(side, (rows["part"] == side["part"]) & (rows["at"] >= side["from"]) & (rows["at"] < side["to"]))
    return placed.select("row.*", "shard", (F.col("at") - F.col("from") + F.col("slots")).alias("slot"))
