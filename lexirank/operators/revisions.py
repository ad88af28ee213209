"""Operators over a change feed of document versions.

A feed row is ``(revision_id, doc, revision, action, event_time, arrived_at,
text)``: ``upsert`` replaces a document's text, ``delete`` removes it.  Rows
with the same ``revision_id`` are one event delivered more than once, and
events may arrive late and out of revision order.  Every result here depends
only on the set of events: a document's current version is its event with the
highest revision, whatever order the events arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.operators.index import count_words
from lexirank.operators.ranking import min_before_within

# Seconds after which an event counts as late.
LATE_AFTER_SECONDS = 86_400


def latest_versions(revisions: DataFrame) -> DataFrame:
    """Each document's event with the highest revision: ``(doc, revision, action, event_time, text)``.

    ``max_by`` is folded inside each task before the shuffle, so a document
    with many revisions sends one row per task, and repeated deliveries of an
    event change nothing.
    """
    version = F.struct("revision", "action", "event_time", "text")
    latest = revisions.groupBy("doc").agg(F.max_by(version, "revision").alias("v"))
    return latest.select("doc", "v.revision", "v.action", "v.event_time", "v.text")


def current_documents(revisions: DataFrame) -> DataFrame:
    """The current text of every live document: ``(doc, revision, event_time, text)``."""
    latest = latest_versions(revisions)
    return latest.filter(F.col("action") == "upsert").select("doc", "revision", "event_time", "text")


def revised_docs(revisions: DataFrame) -> DataFrame:
    """Names of the documents that have at least one event."""
    return revisions.select("doc").distinct()


def revised_counts(base_counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Counts after applying the feed: revised documents take their current text's counts.

    Documents with any event drop their base counts (a deleted document keeps
    none); every other document keeps its base counts.  The anti-join runs on
    the already aggregated counts, so a large document sends at most one row
    per distinct word into it.
    """
    kept = base_counts.select("word", "doc", "cnt").join(revised_docs(revisions), "doc", "left_anti")
    fresh = count_words(current_documents(revisions).select("doc", "text"))
    return kept.select("word", "doc", "cnt").unionByName(fresh)


def count_changes(base_counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Postings whose count differs once the feed is applied: ``(word, doc, old_cnt, new_cnt)``.

    Only revised documents can change, so only their postings are compared.
    """
    docs = revised_docs(revisions)
    old = base_counts.select("word", "doc", F.col("cnt").alias("old_cnt")).join(docs, "doc", "left_semi")
    new = count_words(current_documents(revisions).select("doc", "text")).withColumnRenamed("cnt", "new_cnt")
    both = old.join(new, ["word", "doc"], "full_outer")
    return both.select(
        "word",
        "doc",
        F.coalesce("old_cnt", F.lit(0)).cast("long").alias("old_cnt"),
        F.coalesce("new_cnt", F.lit(0)).cast("long").alias("new_cnt"),
    ).filter(F.col("old_cnt") != F.col("new_cnt"))


def feed_audit(revisions: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per event: copies, arrival lag, lateness and out-of-order arrival.

    ``lag_seconds`` is ``arrived_at - event_time`` in whole seconds rounded
    down; ``late`` is a lag above ``late_after``; ``out_of_order`` means an
    event of the same document with a higher revision arrived strictly earlier.
    """
    events = revisions.groupBy("revision_id").agg(
        F.min("doc").alias("doc"),
        F.min("revision").alias("revision"),
        F.min("action").alias("action"),
        F.min("event_time").alias("event_time"),
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    lag = F.floor(micros / F.lit(1_000_000)).cast("long")
    # Earliest arrival among the same document's higher revisions.
    with_first_newer = min_before_within(
        events, "doc", [F.col("revision").desc(), F.col("revision_id").asc()], "arrived_at", "__newer_arrival"
    )
    return with_first_newer.select(
        "revision_id",
        "doc",
        "revision",
        "action",
        F.col("copies").cast("long").alias("copies"),
        lag.alias("lag_seconds"),
        (lag > late_after).alias("late"),
        F.coalesce(F.col("__newer_arrival") < F.col("arrived_at"), F.lit(False)).alias("out_of_order"),
    )
