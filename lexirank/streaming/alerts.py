"""Alerts for standing queries over a stream of document versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lexirank.functions.text import words
from lexirank.streaming.batchlog import BatchLog

DEFAULT_STANDING_QUERIES = ("Kie's", "daff & ZOUR", "korra", "mérlin", "42 !!")

ALERTS = StructType(
    [
        StructField("query", StringType()),
        StructField("revision_id", LongType()),
        StructField("doc", StringType()),
        StructField("revision", LongType()),
        StructField("event_time", TimestampType()),
    ]
)


def matching_versions(revisions: DataFrame, queries: Sequence[str]) -> DataFrame:
    """A row for each upserted version and each query all of whose words its text holds, in any order."""
    upserts = revisions.filter(F.col("action") == "upsert").withColumn("held", words("text"))
    asked = F.array(*(F.struct(F.lit(q).alias("query"), words(F.lit(q)).alias("words")) for q in dict.fromkeys(queries)))
    matched = F.filter(
        asked, lambda q: (F.size(q["words"]) > 0) & (F.size(F.array_except(q["words"], F.col("held"))) == 0)
    )
    found = upserts.select(F.explode(matched).alias("q"), "revision_id", "doc", "revision", "event_time")
    return found.select(F.col("q.query").alias("query"), "revision_id", "doc", "revision", "event_time")


def query_alert_stream(
    spark: SparkSession,
    revisions: DataFrame,
    table: str,
    checkpoint: str,
    queries: Sequence[str] = DEFAULT_STANDING_QUERIES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write an alert for each version that matches a standing query, once however often it is delivered.

    The state store holds the keys of past alerts only, not of all events.
    """
    alerts = matching_versions(revisions, queries).dropDuplicates(["query", "revision_id"])
    return (
        alerts.writeStream.queryName("query_alerts")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(BatchLog(spark, table, ALERTS).write)
        .start()
    )


def raised_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Every alert so far."""
    return BatchLog(spark, table, ALERTS).read().drop("batch_id")
