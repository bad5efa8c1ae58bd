"""Command line: ``python -m lambdacart <job> ...`` (or the same file through
spark-submit), with the session configured by the cluster.

  batch-refresh DATA_DIR WAREHOUSE [--format csv] [--database NAME]  rebuild every warehouse and serving table
  speed-layer DATA_DIR STORE [--once]   apply the live topic to the live store
  compact STORE                         fold finished live batches into a snapshot
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lambdacart")
    sub = parser.add_subparsers(dest="job", required=True)
    b = sub.add_parser("batch-refresh")
    b.add_argument("data_dir")
    b.add_argument("warehouse")
    b.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                   help="how the behaviour log and the categories are stored")
    b.add_argument("--database", help="also give the tables lasting names in this catalog database")
    s = sub.add_parser("speed-layer")
    s.add_argument("data_dir", help="folder with category.parquet and the live topic files")
    s.add_argument("store")
    s.add_argument("--topic", help="folder or file of topic messages (default DATA_DIR/live_events.parquet)")
    s.add_argument("--kafka", help="bootstrap servers; reads TOPIC_NAME from Kafka instead of files")
    s.add_argument("--topic-name")
    s.add_argument("--once", action="store_true", help="process what is there and stop")
    c = sub.add_parser("compact")
    c.add_argument("store")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lambdacart-{args.job}").getOrCreate()
    from lambdacart.plans import batch
    from lambdacart.plans.context import Context
    from lambdacart.sources.tables import Warehouse
    from lambdacart.sources.topic import read_event_stream
    from lambdacart.streaming import speed_layer
    from lambdacart.streaming.store import LiveStore

    if args.job == "batch-refresh":
        ctx = Context(spark, args.data_dir, input_format=args.format)
        report = (batch.refresh_named_tables(ctx, args.warehouse, args.database) if args.database
                  else batch.batch_refresh(ctx, Warehouse(spark, args.warehouse)))
        report.show(truncate=False)
    elif args.job == "speed-layer":
        ctx = Context(spark, args.data_dir)
        source = args.topic or f"{args.data_dir.rstrip('/')}/live_events.parquet"
        stream = read_event_stream(spark, source, topic=args.topic_name, bootstrap_servers=args.kafka,
                                   starting_offsets="earliest")
        trigger = {"availableNow": True} if args.once else None
        query = speed_layer.run_speed_layer(stream, ctx.category_map, LiveStore(args.store), trigger=trigger)
        query.awaitTermination()
    else:
        print(speed_layer.compact_deltas(spark, LiveStore(args.store)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
