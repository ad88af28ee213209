"""An index over time: how often each word stood in each document, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions.text import words
from lexirank.operators.ranking import min_before_within


def version_spans(revisions: DataFrame) -> DataFrame:
    """``(doc, valid_from, valid_to, action, text)`` of every version that was ever current.

    An event makes its version current unless a higher revision was made before
    it; equal revisions go to the higher ``revision_id``.  ``valid_to`` is null
    for the version that still stands.  Texts take no part in the ordering.
    """
    # Negated, so that the smallest is the newest version.
    version = F.struct((-F.col("revision")).alias("revision"), (-F.col("revision_id")).alias("revision_id"))
    made = revisions.groupBy("doc", "event_time").agg(F.min(version).alias("version"))
    earlier = min_before_within(made, "doc", [F.col("event_time").asc()], "version", "before")
    current = earlier.filter(F.col("before").isNull() | (F.col("version") < F.col("before"))).select(
        "doc", F.col("event_time").alias("valid_from"), (-F.col("version.revision_id")).alias("revision_id")
    )
    spans = min_before_within(current, "doc", [F.col("valid_from").desc()], "valid_from", "valid_to")
    events = revisions.groupBy("revision_id").agg(F.first(F.struct("action", "text")).alias("event"))
    return spans.join(events, "revision_id").select("doc", "valid_from", "valid_to", "event.action", "event.text")


def index_history(revisions: DataFrame) -> DataFrame:
    """``(word, doc, cnt, valid_from, valid_to)``: the longest spans in which a count stayed the same.

    The index as of a moment ``t`` is
    ``valid_from <= t AND (valid_to IS NULL OR valid_to > t)``.
    """
    live = version_spans(revisions).filter(F.col("action") == "upsert")
    tokens = live.select("doc", "valid_from", "valid_to", F.explode(words("text")).alias("word"))
    counts = tokens.groupBy("word", "doc", "valid_from", "valid_to").agg(F.count(F.lit(1)).alias("cnt"))

    in_time = Window.partitionBy("word", "doc").orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(in_time) == F.col("valid_from")) & (F.lag("cnt").over(in_time) == F.col("cnt"))
    marked = counts.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("span", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy("word", "doc", "span", "cnt").agg(
        F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from")
    )
    return spans.select("word", "doc", "cnt", "valid_from", "valid_to")
