"""Phrases in running text, with the words around them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions.text import WORD_PATTERN, words


def find_phrases(lines: DataFrame, phrases: Sequence[str], around: int = 5) -> DataFrame:
    """``(phrase, path, word_no, line_offset, before, after)`` for every occurrence of a phrase.

    ``lines`` are the rows of :func:`lexirank.sources.files.line_offsets`.  A
    phrase occurs where its words directly follow one another in a file, also
    across lines; overlapping occurrences all count.  ``word_no`` numbers the
    file's words from 0, ``line_offset`` is where the first word's line starts,
    and ``before`` and ``after`` hold up to ``around`` words.  Phrases without
    words are never found.

    Each line sees only the few words next to it, so no file's words are
    gathered in one row.
    """
    wanted = {p: found for p in phrases if (found := re.findall(WORD_PATTERN, p.lower()))}
    if not wanted:
        schema = "phrase string, path string, word_no long, line_offset long, before string, after string"
        return lines.sparkSession.createDataFrame([], schema)

    # Lines without words are left out, so each neighbour adds at least one word.
    worded = lines.select("path", "byte_offset", words("text").alias("words")).where(F.size("words") > 0)
    in_file = Window.partitionBy("path").orderBy("byte_offset")
    following = max(map(len, wanted.values())) - 1 + around
    first_words = F.slice("words", 1, following)
    last_words = F.slice("words", F.greatest(F.size("words") - around, F.lit(0)) + 1, around)
    placed = worded.select(
        "path",
        "byte_offset",
        "words",
        F.coalesce(F.sum(F.size("words")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("word_no"),
        F.flatten(F.collect_list(last_words).over(in_file.rowsBetween(-around, -1))).alias("earlier"),
        F.flatten(F.collect_list(first_words).over(in_file.rowsBetween(1, following))).alias("later"),
    ).where(F.arrays_overlap("words", F.array(*(F.lit(w[0]) for w in wanted.values()))))
    near = placed.select(
        "path",
        F.col("byte_offset").alias("line_offset"),
        (F.col("word_no") - F.size("earlier")).alias("near_no"),
        F.sequence(F.size("earlier"), F.size("earlier") + F.size("words") - 1).alias("places"),
        F.concat("earlier", "words", "later").alias("near"),
    )

    def occurrences(phrase: str, parts: list[str]) -> Column:
        def here(at: Column) -> Column:
            same = F.get("near", at) == parts[0]
            for i, part in enumerate(parts[1:], 1):
                same = same & (F.get("near", at + i) == part)
            return same

        def described(at: Column) -> Column:
            before = F.slice("near", F.greatest(at - around, F.lit(0)) + 1, F.least(at, F.lit(around)))
            return F.struct(
                F.lit(phrase).alias("phrase"),
                (F.col("near_no") + at).alias("word_no"),
                F.array_join(before, " ").alias("before"),
                F.array_join(F.slice("near", at + len(parts) + 1, around), " ").alias("after"),
            )

        return F.transform(F.filter("places", here), described)

    found = near.select("path", "line_offset", F.inline(F.concat(*(occurrences(*item) for item in wanted.items()))))
    return found.select("phrase", "path", "word_no", "line_offset", "before", "after")
