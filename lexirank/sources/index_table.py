"""A stored count index that takes new document versions without a rewrite.

The table has two Parquet folders.  ``postings`` holds ``(word, doc, cnt,
update)`` and only ever grows: an update appends the counts of the documents it
revises.  ``versions`` holds ``(doc, revision, update)`` and says which update a
document's counts come from; one without an entry keeps the counts that the
table was created with.  A deleted document has a version but no postings.

An update takes a document's version only if it is newer than the stored one, so
feeds give the same table in whatever order, and however often, they are applied.
Versions are written last: what an interrupted update left behind belongs to no
version, and readers pass over it.  :func:`compact` leaves such rows out.

Positions are not stored: they depend on every document of a word, so
:func:`read_ranked` ranks on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators.index import count_words, rank_postings
from lexirank.operators.revisions import current_documents

#: Stands for the counts that a table was created with.
_CREATED = ""


def _postings(path: str) -> str:
    return f"{path}/postings"


def _versions(path: str) -> str:
    return f"{path}/versions"


def create(counts: DataFrame, path: str) -> None:
    """Write ``counts`` as a new index table; an existing path is an error."""
    none = counts.sparkSession.createDataFrame([], "doc string, revision long, update string")
    none.write.parquet(_versions(path))
    counts.select("word", "doc", F.col("cnt").cast("long").alias("cnt"), F.lit(_CREATED).alias("update")).write.parquet(
        _postings(path)
    )


def _latest_versions(spark: SparkSession, path: str) -> DataFrame:
    latest = F.max(F.struct("revision", "update"))
    return spark.read.parquet(_versions(path)).groupBy("doc").agg(latest.alias("v")).select("doc", "v.revision", "v.update")


def _current_postings(spark: SparkSession, path: str) -> DataFrame:
    latest = _latest_versions(spark, path).select("doc", F.col("update").alias("current"))
    stored = spark.read.parquet(_postings(path)).join(latest, "doc", "left")
    return stored.where(F.col("update") == F.coalesce("current", F.lit(_CREATED))).select("word", "doc", "cnt", "update")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(word, doc, cnt)`` of a stored index."""
    return _current_postings(spark, path).select("word", "doc", "cnt")


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    """The stored index ranked: ``(word, doc, cnt, pos)``."""
    return rank_postings(read_counts(spark, path))


def apply_revisions(spark: SparkSession, path: str, revisions: DataFrame) -> None:
    """Replace the postings of every document that ``revisions`` has a newer version of.

    A document's new postings are the counts of its current text; a deleted
    document has none.  Nothing stored is read but the versions.
    """
    update = F.lit(uuid.uuid4().hex).alias("update")
    known = _latest_versions(spark, path).select("doc", F.col("revision").alias("known"))

    def newer(versions: DataFrame) -> DataFrame:
        return versions.join(known, "doc", "left").where("known is null or revision > known")

    fresh = count_words(newer(current_documents(revisions)).select("doc", "text"))
    fresh.select("word", "doc", "cnt", update).write.mode("append").parquet(_postings(path))
    revised = newer(revisions.groupBy("doc").agg(F.max("revision").alias("revision")))
    revised.select("doc", "revision", update).write.mode("append").parquet(_versions(path))


def compact(spark: SparkSession, path: str, output: str) -> None:
    """Write the table at ``path`` to the new path ``output``, without replaced postings."""
    _latest_versions(spark, path).write.parquet(_versions(output))
    _current_postings(spark, path).write.parquet(_postings(output))
