"""A saved index for ranked search: postings in word order and the corpus figures that scores need.

``postings`` holds ``(word, doc, cnt, length)``, where ``length`` is the
document's number of words, sorted by word so that a search reads only the files
and row groups of its words.  ``corpus`` holds one row: the number of documents
with any word, and their mean length.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators.ranking import rank_within
from lexirank.operators.stats import query_words

# How soon repeated occurrences stop adding to a score, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def save_search_index(counts: DataFrame, path: str) -> None:
    """Save term counts ``(word, doc, cnt)`` for :func:`search`; an existing path is an error."""
    lengths = counts.groupBy("doc").agg(F.sum("cnt").alias("length"))
    postings = counts.join(lengths, "doc").select("word", "doc", "cnt", "length")
    saved = os.path.join(path, "postings")
    postings.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.parquet(saved)
    # Each document's words add up to its length, so the saved postings give both figures.
    documents = counts.sparkSession.read.parquet(saved).groupBy("doc").agg(F.max("length").alias("length"))
    figures = documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length"))
    figures.write.parquet(os.path.join(path, "corpus"))


def search(spark: SparkSession, path: str, queries: Sequence[str]) -> DataFrame:
    """``(query, doc, matched, score, pos)``: documents holding any word of a query, best first.

    The score is BM25.  ``matched`` is how many of the query's distinct words
    the document holds.  Queries are split by the index's word rule; one without
    words finds nothing.  Equal scores are ordered by document.
    """
    asked = query_words(spark, queries)
    wanted = [row["word"] for row in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(os.path.join(path, "postings")).filter(F.col("word").isin(wanted))
    corpus = spark.read.parquet(os.path.join(path, "corpus"))

    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.ln(1 + (F.col("documents") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    # One row for each word of each query.
    weights = asked.join(holding, "word").join(F.broadcast(corpus)).withColumn("rarity", rarity)
    relative = F.col("length") / F.col("mean_length")
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    score = F.col("rarity") * (SATURATION + 1) * F.col("cnt") / (F.col("cnt") + held_back)
    found = postings.join(F.broadcast(weights), "word").groupBy("query", "doc").agg(
        F.count(F.lit(1)).alias("matched"), F.sum(score).alias("score")
    )
    return rank_within(found, "query", [F.col("score").desc(), F.col("doc").asc()], "pos")
