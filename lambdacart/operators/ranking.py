"""Exact ranks within groups that may be very large.

A window partitioned by group sorts each group in one task; when one group holds
a large share of the rows (a category with a tenth of the log) that task becomes
the job. Here the rows are range-partitioned on (group, order), so a big group is
spread over many tasks in sorted order; each task numbers its rows, and a small
table of per-task counts gives every task its starting offset within each group.
That table has at most (tasks + groups) rows, since each task holds a contiguous
run of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lambdacart.config import ensure_checkpoint_dir
from lambdacart.operators.joins import broadcast_if_small


def distributed_row_number(df: DataFrame, group: str, order: list[Column], name: str,
                           checkpoint: bool = True, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its group in
    ``order``. ``order`` must make positions unique within a group (end it with a
    key), so that a recomputed task numbers its rows the same way.

    The numbered rows are checkpointed (to the session's checkpoint folder) before
    the offsets are joined back, so both uses see one and the same numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    numbered = sorted_rows.withColumn("_task", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    if checkpoint:
        ensure_checkpoint_dir(spark)
        numbered = numbered.checkpoint(eager=True)
    runs = numbered.groupBy("_task", group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    side = broadcast_if_small(offsets.select("_task", group, "_first", "_offset"), label="rank offsets")
    joined = numbered.join(side, ["_task", group])
    return joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")).drop(
        "_task", "_pos", "_first", "_offset")
