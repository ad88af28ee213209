"""Likely misspellings: rare words a few letters away from a much more common one.

Two words at most ``d`` letters apart become equal when up to ``d`` letters are
deleted from each.  So every word gets all strings that such deletions leave as
join keys, and only words that share a key have their distance computed.  The
number of keys grows with a power of the word's length.  Long words are cut into
``d + 1`` parts instead: one of them stands unchanged in the other word, shifted
by ``d`` letters at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest word, in letters, that gets its keys by deletion.
SHORT = 20


def _deletions(word: Column, most: int) -> Column:
    """All strings that are left of ``word`` when up to ``most`` letters are deleted."""
    left = F.array(word)
    found = left
    for _ in range(most):
        one_less = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w))))
        left = F.array_distinct(F.flatten(F.transform(F.filter(left, lambda w: F.length(w) > 0), one_less)))
        found = F.concat(found, left)
    return F.array_distinct(found)


def _parts(word: Column, length: Column, distance: int, shifts: int) -> Column:
    """``length:part:letters`` of the parts of a word with ``length`` letters, as they stand in ``word`` with any shift."""
    size = F.floor(length / (distance + 1)).cast("int")
    keys = []
    for part in range(distance + 1):
        letters = length - size * distance if part == distance else size
        for shift in range(-shifts, shifts + 1):
            start = size * part + 1 + shift
            text = F.when((start > 0) & (start + letters - 1 <= F.length(word)), F.substring(word, start, letters))
            keys.append(F.concat(length.cast("string"), F.lit(f":{part}:"), text))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def likely_misspellings(totals: DataFrame, distance: int = 2, ratio: int = 100) -> DataFrame:
    """``(word, cnt, suggestion, distance, suggestion_cnt)`` from each word's occurrences ``(word, cnt)``.

    A word has a row if another occurs at least ``ratio`` times as often and is at
    most ``distance`` letters away, and at most a third of the word's own letters.
    The suggestion is the nearest such word, then the most frequent, then the
    first in byte order.
    """
    most = totals.agg(F.max("cnt").alias("most"))
    rare = totals.join(F.broadcast(most)).where((F.col("cnt") * ratio <= F.col("most")) & (F.length("word") >= 3)).drop("most")
    common = totals.where(F.col("cnt") >= ratio).select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))

    # Short words meet words of up to ``distance`` letters more, so the two ranges overlap.
    word, other = F.col("word"), F.col("suggestion")
    short = rare.where(F.length(word) <= SHORT).select("*", F.explode(_deletions(word, distance)).alias("key"))
    near_short = common.where(F.length(other) <= SHORT + distance).select("*", F.explode(_deletions(other, distance)).alias("key"))
    lengths = F.explode(F.sequence(F.length(word) - distance, F.length(word) + distance)).alias("other_length")
    long = rare.where(F.length(word) > SHORT).select("*", lengths)
    long = long.select("word", "cnt", F.explode(_parts(word, F.col("other_length"), distance, distance)).alias("key"))
    near_long = common.where(F.length(other) > SHORT - distance).select("*", F.explode(_parts(other, F.length(other), distance, 0)).alias("key"))

    pairs = short.join(near_short, "key").unionByName(long.join(near_long, "key")).where(F.col("suggestion_cnt") >= F.col("cnt") * ratio)
    apart = F.levenshtein(word, other)
    near = pairs.withColumn("distance", apart).where(F.col("distance") <= F.least(F.lit(distance), F.floor(F.length(word) / 3)))
    # The least of these is the suggestion; tasks fold it before the shuffle.
    choice = F.struct("distance", (-F.col("suggestion_cnt")).alias("often"), "suggestion")
    best = near.groupBy("word", "cnt").agg(F.min(choice).alias("best"))
    return best.select("word", "cnt", "best.suggestion", "best.distance", (-F.col("best.often")).alias("suggestion_cnt"))
