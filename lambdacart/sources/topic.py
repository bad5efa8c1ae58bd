"""The live behaviour topic: subscribe to it as a stream, or publish to it.

With a broker address the Kafka connector is used; without one, the topic is a
folder of files, which is how the jobs run offline and in tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lambdacart import schemas


def read_event_stream(spark: SparkSession, source: str, *, topic: str | None = None,
                      bootstrap_servers: str | None = None, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None,
                      starting_offsets: str = "latest") -> DataFrame:
    """A streaming DataFrame of topic messages with the columns of ``LIVE_MESSAGE``.

    From Kafka the message value is decoded as text. From files, ``source`` is a
    folder (or file) of Parquet message rows, or of JSON lines when ``fmt`` is
    ``text``; each text line then becomes one message value.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("timestamp").alias("msg_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream
    if not source.rstrip("/").endswith("/") and _looks_like_file(spark, source):
        # The file source watches folders: watch the parent, for this file name only.
        parent, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = parent
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        lines = reader.text(source)
        return lines.select(
            F.lit(None).cast("long").alias("msg_offset"),
            F.lit(0).alias("topic_partition"),
            F.current_timestamp().alias("msg_time"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("value"),
        )
    return reader.schema(schemas.LIVE_MESSAGE).parquet(source)


def _looks_like_file(spark: SparkSession, path: str) -> bool:
    """A local path naming one file (a table stored as a single Parquet file)."""
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def write_events(messages: DataFrame, sink: str, *, topic: str | None = None,
                 bootstrap_servers: str | None = None) -> None:
    """Publish a table of messages (a ``value`` column, optionally ``key``).

    To Kafka when a broker is given; otherwise ``sink`` becomes a folder of text
    files with one message per line, fully replaced.
    """
    if bootstrap_servers:
        cols = [F.col("value")]
        if "key" in messages.columns:
            cols.append(F.col("key").cast("string"))
        (messages.select(*cols).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    messages.select("value").write.mode("overwrite").text(sink)
