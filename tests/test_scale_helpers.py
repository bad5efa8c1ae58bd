"""Helpers that keep heavy groups spread over many tasks give exact results."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lambdacart.operators.joins import EXPAND_CHUNK, broadcast_if_small, explode_range, measured_bytes
from lambdacart.operators.ranking import distributed_row_number


def test_distributed_row_number_matches_a_window_on_a_skewed_group(spark):
    # Made-up scores: group "hot" holds most rows, a few small groups around it.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("grp"),
        F.col("id").cast("string").alias("item"),
        (F.col("id") * 7919 % 1000).cast("double").alias("score"))
    order = [F.col("score").desc(), F.col("item").asc()]
    got = distributed_row_number(df, "grp", order, "pos", partitions=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_explode_range_crosses_chunks(spark):
    df = spark.createDataFrame([("a", EXPAND_CHUNK + 5), ("b", 3)], "k string, n long")
    out = explode_range(df, "n", "i", partitions=4)
    counts = {r["k"]: (r["c"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.count_distinct("i").alias("d")).collect()}
    assert counts == {"a": (EXPAND_CHUNK + 5, 1, EXPAND_CHUNK + 5, EXPAND_CHUNK + 5), "b": (3, 1, 3, 3)}


def test_measured_broadcast_decision(spark):
    df = spark.createDataFrame([("abc", 1), ("de", 2)], "s string, n long")
    rows, size = measured_bytes(df)
    assert rows == 2 and size == (8 + 3 + 8) + (8 + 2 + 8)
    plan_small = broadcast_if_small(df, max_bytes=1000).join(spark.range(3).withColumnRenamed("id", "n"), "n")
    plan_big = broadcast_if_small(df, max_bytes=10).join(spark.range(3).withColumnRenamed("id", "n"), "n")
    assert "ResolvedHint" in plan_small._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in plan_big._jdf.queryExecution().analyzed().toString()
