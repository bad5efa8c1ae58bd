"""Session settings, the analysis window and where jobs keep their outputs."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class BehaviorWindow:
    """The calendar window of the batch log and the day recency is measured to.

    ``start`` and ``end`` are whole UTC days, both included; ``as_of`` is the day
    from which recency (R) counts back.
    """

    start: dt.date
    end: dt.date
    as_of: dt.date

    @property
    def start_epoch(self) -> int:
        return _epoch_of(self.start)

    @property
    def end_epoch(self) -> int:
        """Last second of ``end``."""
        return _epoch_of(self.end + dt.timedelta(days=1)) - 1

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def _epoch_of(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


# The nine-day batch window of the shop's log and the day after it.
DEFAULT_WINDOW = BehaviorWindow(dt.date(2017, 11, 25), dt.date(2017, 12, 3), dt.date(2017, 12, 4))

# Most bytes of a file that one task reads. The log takes some ten bytes a row, and a task may
# hold a group for each of its rows.
MAX_SPLIT_BYTES = 32 << 20
# Most shuffled bytes that small partitions are merged to; sorting takes about twenty times as much memory.
MAX_MERGED_BYTES = 16 << 20

# Micro-batch interval of the speed layer.
DEFAULT_TRIGGER_INTERVAL = "2 seconds"


def _at_most(spark: SparkSession, setting: str, limit: int) -> None:
    """Lower a size to ``limit`` bytes, unless the session has a smaller one."""
    size = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", spark.conf.get(setting).strip().lower())
    if size is None or int(size[1]) << 10 * " kmgtp".index(size[2] or " ") > limit:
        spark.conf.set(setting, f"{limit}b")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC wall clock, adaptive execution, and tasks
    whose memory does not grow with the tables."""
    _at_most(spark, "spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)
    _at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", MAX_MERGED_BYTES)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only
    a local-mode session without one gets a fresh folder of its own, since a folder
    on one machine's disk is no use to a cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="lambdacart-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to; returns it."""
    return checkpoint_root(spark)


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    path = f"{root}/lambdacart/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
