"""Folding separately counted batches into running totals.

``batch_counts`` rows are ``(batch_id, word, doc, cnt)``; batches are applied
in ascending ``batch_id`` and every row adds its count (repeated rows
included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def running_totals(batch_counts: DataFrame) -> DataFrame:
    """Each key's running total after every batch that touches it.

    Rows are first summed per (batch, word, doc), so the window over a key
    holds at most one row per batch, however hot the document is.
    """
    per_batch = batch_counts.groupBy("batch_id", "word", "doc").agg(F.sum("cnt").alias("cnt"))
    upto = Window.partitionBy("word", "doc").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("batch_id", "word", "doc", F.sum("cnt").over(upto).cast("long").alias("total"))


def write_snapshots(totals: DataFrame, path: str) -> None:
    """Store running totals partitioned by batch: batch ``b`` holds the keys it changed."""
    # Range partitioning on (batch, word, doc): a large batch is written by
    # several tasks, and each task writes into few batch folders.
    ordered = totals.repartitionByRange("batch_id", "word", "doc")
    ordered.write.mode("errorifexists").partitionBy("batch_id").parquet(path)


def snapshot_after(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The merged counts ``(word, doc, cnt)`` as they stood after ``batch_id`` (default: all).

    Each key's latest total at or before the batch; the filter on the
    partition column prunes the later batches' folders.
    """
    stored = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    if batch_id is not None:
        stored = stored.filter(F.col("batch_id") <= F.lit(batch_id))
    latest = stored.groupBy("word", "doc").agg(F.max_by("total", "batch_id").alias("cnt"))
    return latest.select("word", "doc", F.col("cnt").cast("long"))
