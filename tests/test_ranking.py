"""The skew-proof numbering primitives against plain single-task windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lexirank.operators.ranking import min_before_within, number_rows, rank_within
from tests.helpers import rows_of


def _hot_rows(n_hot=3000, n_cold=400, seed=7):
    rnd = random.Random(seed)
    rows = [("hot", f"d{i:05d}", rnd.randint(1, 6)) for i in range(n_hot)]
    rows += [(f"w{j % 37}", f"d{j:05d}", rnd.randint(1, 4)) for j in range(n_cold)]
    rows.append(("", "d0", 1))  # empty group name
    return rows


def test_rank_within_matches_window_with_a_hot_group(spark):
    df = spark.createDataFrame(_hot_rows(), "g string, doc string, cnt long")
    order = [F.col("cnt").desc(), F.col("doc").asc()]
    got = rank_within(df, "g", order, "pos", partitions=7)
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert rows_of(got) == rows_of(expected)


def test_rank_within_spreads_the_hot_group_over_tasks(spark):
    df = spark.createDataFrame(_hot_rows(), "g string, doc string, cnt long")
    got = rank_within(df, "g", [F.col("cnt").desc(), F.col("doc").asc()], "pos", partitions=6)
    tasks = got.filter(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_number_rows_is_a_global_row_number(spark):
    df = spark.createDataFrame([(f"w{i % 50}", i % 13) for i in range(500)], "word string, n long").distinct()
    order = [F.col("n").desc(), F.col("word").asc()]
    got = number_rows(df, order, "rank", partitions=5)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert rows_of(got) == rows_of(expected)


def test_min_before_within_matches_window(spark):
    rnd = random.Random(3)
    rows = [("hot", i, rnd.randint(0, 10_000)) for i in range(2000)]
    rows += [(f"g{i % 11}", i, rnd.randint(0, 10_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = min_before_within(df, "g", [F.col("k").desc()], "v", "m", partitions=6)
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("m", F.min("v").over(w))
    assert rows_of(got) == rows_of(expected)


def test_sum_before_matches_window(spark):
    from lexirank.operators.ranking import sum_before

    df = spark.createDataFrame([(f"f{i:04d}", (i * 37) % 11) for i in range(700)], "path string, n long")
    got = sum_before(df, [F.col("path").asc()], "n", "before", partitions=6)
    w = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long"))
    assert rows_of(got) == rows_of(expected)


def test_without_exchange_reuse_the_window_fallback_gives_the_same_numbers(spark):
    df = spark.createDataFrame(_hot_rows(n_hot=300, n_cold=100), "g string, doc string, cnt long")
    order = [F.col("cnt").desc(), F.col("doc").asc()]
    balanced = rows_of(rank_within(df, "g", order, "pos", partitions=5))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        fallback = rank_within(df, "g", order, "pos", partitions=5)
        assert "rangepartitioning" not in fallback._jdf.queryExecution().executedPlan().toString()
        assert rows_of(fallback) == balanced
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
