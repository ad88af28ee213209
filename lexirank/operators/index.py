"""The inverted-index operators: tokens, term counts, ranked postings, report.

Every function takes and returns a DataFrame and only builds a lazy plan.

Data shapes used throughout:

* corpus   ``(doc string, text string, ...)``  -- many rows may share a doc
* tokens   ``(doc string, word string)``       -- one row per word occurrence
* counts   ``(word string, doc string, cnt bigint)``
* ranked   ``(word, doc, cnt, pos bigint)``    -- pos 1.. within each word
* report   ``(word, pos, line string)``        -- pos 0 is the word's own line

Postings are ordered by count descending (as a number), then document name
ascending in binary (UTF-8 byte) order, so ``chap10`` sorts before ``chap2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions.text import normalized, word_counts, words
from lexirank.operators.ranking import number_rows, rank_within


def posting_order() -> list:
    """Posting order inside one word: most frequent first, then document name."""
    return [F.col("cnt").desc(), F.col("doc").asc()]


def normalize_text(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Lower-case ``text`` and turn every code point outside a-z into a space."""
    return corpus.withColumn(text, normalized(text))


def tokenize(corpus: DataFrame) -> DataFrame:
    """One ``(doc, word)`` row per word occurrence; null or empty text gives none."""
    return corpus.select("doc", F.explode(words("text")).alias("word"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (word, doc); pairs that never occur have no row.

    Spark plans this as a partial aggregate before the shuffle and a final one
    after it, so a document holding a large share of the text still sends only
    one row per distinct word from each task.
    """
    return tokens.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("cnt"))


def count_words(corpus: DataFrame) -> DataFrame:
    """``term_counts(tokenize(corpus))``: the counts of a corpus of (doc, text)."""
    return term_counts(tokenize(corpus))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum several count tables per (word, doc) without rereading any text."""
    if not counts:
        raise ValueError("merge_counts needs at least one count table")
    union = counts[0].select("word", "doc", "cnt")
    for other in counts[1:]:
        union = union.unionByName(other.select("word", "doc", "cnt"))
    return union.groupBy("word", "doc").agg(F.sum("cnt").cast("long").alias("cnt"))


def rank_postings(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number each word's postings 1.. by count descending, then doc ascending.

    Rows are not summed or de-duplicated.  The numbering never assigns a whole
    word to one task (see :mod:`lexirank.operators.ranking`).
    """
    base = counts.select("word", "doc", F.col("cnt").cast("long").alias("cnt"))
    return rank_within(base, "word", posting_order(), "pos", partitions=partitions, ordered=["cnt", "doc"])


def top_k_postings(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each word's ``k`` most frequent documents, with their positions.

    Written as ``row_number() <= k`` over a window so that Spark inserts a
    partial group limit before the shuffle: each task forwards at most ``k``
    rows per word, however long the word's posting list is.
    """
    w = Window.partitionBy("word").orderBy(*posting_order())
    return (
        counts.select("word", "doc", "cnt")
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= k)
        .withColumn("pos", F.col("pos").cast("long"))
    )


def posting_lists(counts: DataFrame) -> DataFrame:
    """One row per word with its postings as an ordered array of (doc, cnt).

    This puts a word's whole list in one row, so it is meant for lookups and
    small outputs; the text sinks work on the row form from
    :func:`rank_postings` instead.
    """
    keyed = F.struct(
        (-F.col("cnt")).alias("k"),
        F.col("doc").alias("doc"),
        F.col("cnt").cast("long").alias("cnt"),
    )
    return counts.groupBy("word").agg(
        F.transform(
            F.array_sort(F.collect_list(keyed)),
            lambda p: F.struct(p["doc"].alias("doc"), p["cnt"].alias("cnt")),
        ).alias("postings")
    )


def posting_line(doc: str = "doc", cnt: str = "cnt"):
    """The report line of one posting: ``<doc,<TAB>cnt>``."""
    return F.concat(F.lit("<"), F.col(doc), F.lit(",\t"), F.col(cnt).cast("string"), F.lit(">"))


def render_index(ranked: DataFrame) -> DataFrame:
    """Report lines: the bare word at pos 0, then ``<doc,<TAB>cnt>`` per posting.

    One pass: the first posting of each word also emits the word's header line.
    """
    header = F.struct(F.col("word").alias("word"), F.lit(0).cast("long").alias("pos"), F.col("word").alias("line"))
    line = F.struct(F.col("word").alias("word"), F.col("pos").alias("pos"), posting_line().alias("line"))
    lines = F.when(F.col("pos") == 1, F.array(header, line)).otherwise(F.array(line))
    return ranked.select(F.inline(lines))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents holding each word (the length of its posting list)."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def collection_frequency(counts: DataFrame) -> DataFrame:
    """Total occurrences per word, ranked 1.. by occurrences then word."""
    totals = counts.groupBy("word").agg(F.sum("cnt").cast("long").alias("occurrences"))
    return number_rows(totals, [F.col("occurrences").desc(), F.col("word").asc()], "rank")


def positional_postings(lines: DataFrame) -> DataFrame:
    """Positional index: occurrences of each word per (path, line byte offset).

    ``lines`` is ``(path, byte_offset, text)`` as produced by
    :func:`lexirank.sources.files.line_offsets`, one row per line.  Each line's
    words are counted inside its row, so no task holds a table of counts.
    """
    return lines.select("path", "byte_offset", F.inline(word_counts("text"))).select("word", "path", "byte_offset", "cnt")
