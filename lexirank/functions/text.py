"""Column expressions for turning text into index words.

A word is a maximal run of the letters ``a``-``z`` after the text has been
lower-cased.  Lower-casing uses full Unicode rules (the Kelvin sign becomes
``k``; ``İ`` becomes ``i`` followed by a combining dot), so it must happen
before the letter filter.  Everything else -- digits, apostrophes, hyphens,
accented letters, white space -- separates words.

All expressions here are built-in Spark SQL functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: one maximal run of ASCII lower-case letters.
WORD_PATTERN = "[a-z]+"
# One code point that cannot be part of a word.
NON_WORD_CHAR = "[^a-z]"
# Any code point outside 7-bit ASCII.
NON_ASCII_CHAR = "[^\\x00-\\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; null text gives null (no words)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def normalized(text: Column | str) -> Column:
    """Lower-case ``text`` and replace every code point outside a-z by one space."""
    return F.regexp_replace(F.lower(_col(text)), NON_WORD_CHAR, " ")


def word_count(text: Column | str) -> Column:
    """Number of words in ``text`` (0 for null or empty text)."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def has_non_ascii(text: Column | str) -> Column:
    """True where ``text`` holds a code point above U+007F (false for null)."""
    return F.coalesce(_col(text).rlike(NON_ASCII_CHAR), F.lit(False))


def word_tallies(text: Column | str) -> Column:
    """Array of ``struct(word, occurrences, holder)`` for a text, ready to sum.

    Each word occurrence gives ``(word, 1, 0)`` and each distinct word once
    more ``(word, 0, 1)``, so summing per word gives its occurrences and the
    number of texts that hold it, in a single aggregation.
    """
    w = F.coalesce(words(text), F.array().cast("array<string>"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    every = F.transform(w, lambda x: F.struct(x.alias("word"), one.alias("occurrences"), zero.alias("holder")))
    distinct = F.transform(
        F.array_distinct(w), lambda x: F.struct(x.alias("word"), zero.alias("occurrences"), one.alias("holder"))
    )
    return F.concat(every, distinct)


def word_counts(text: Column | str) -> Column:
    """Array of ``struct(word, cnt)``: each distinct word of ``text`` with its occurrences.

    The words are sorted, so a word's occurrences are the distance from its first
    place to the next word's: no text is searched once per word.
    """

    def counted(w: Column) -> Column:
        places = F.transform(w, lambda x, i: F.when((i == 0) | (x != F.get(w, i - 1)), i))
        return F.transform(F.array(F.array_compact(places)), lambda first: runs(w, first))

    def runs(w: Column, first: Column) -> Column:
        def run(i: Column, j: Column) -> Column:
            end = F.coalesce(F.get(first, j + 1), F.size(w))
            return F.struct(F.get(w, i).alias("word"), (end - i).cast("long").alias("cnt"))

        return F.transform(first, run)

    # One-element arrays name a value, so that it is computed once.
    return F.flatten(F.flatten(F.transform(F.array(F.sort_array(words(text))), counted)))
