"""Index jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns the result as a DataFrame.  Jobs whose result is a saved
table write it first (under ``output`` or a fresh folder below the session's
checkpoint directory) and return the table as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import batches as bt
from lexirank.operators import concordance
from lexirank.operators import history
from lexirank.operators import index as ix
from lexirank.operators import revisions as rv
from lexirank.operators import similar
from lexirank.operators import spelling
from lexirank.operators import stats as st
from lexirank.operators.ranking import ranks_in_order
from lexirank.session import work_dir
from lexirank.sources import countfiles as cf
from lexirank.sources import files as fl
from lexirank.sources import index_table as it
from lexirank.sources import reports as rp
from lexirank.sources import search_index
from lexirank.sources import tables as tb


def _passage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts ``(word, doc, cnt)`` of the passages table."""
    return ix.count_words(tb.passages(spark, tables_dir))


def _single_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word occurrence as a count of one, for totals that need no count per document."""
    return ix.tokenize(tb.passages(spark, tables_dir)).withColumn("cnt", F.lit(1))


def _saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages' term counts, saved as a table.

    Spark reads the input of a global sort twice, first to find the bounds of its
    ranges.  From a saved table, the words are not counted a second time for that.
    """
    stored = work_dir(spark, "term-counts")
    _passage_counts(spark, tables_dir).write.parquet(stored)
    return spark.read.parquet(stored)


def passage_index(spark: SparkSession, tables_dir: str, save_counts: bool = False) -> DataFrame:
    """Ranked postings ``(word, doc, cnt, pos)`` of the passages table.

    Lazy, unless ``save_counts`` has the term counts saved first.
    """
    return ix.rank_postings((_saved_counts if save_counts else _passage_counts)(spark, tables_dir))


def save_index(ranked: DataFrame, output: str) -> None:
    """Save a ranked index as Parquet.

    The ranking leaves rows range-partitioned and sorted by word, so each file
    covers one word range and lookups by word skip the other files and row
    groups from their statistics.
    """
    ranked.select("word", "doc", "cnt", "pos").write.mode("errorifexists").parquet(output)


def build_index_from_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Index the passages table and save it as a table of (word, doc, cnt, pos)."""
    output = output or work_dir(spark, "passage-index")
    save_index(passage_index(spark, tables_dir), output)
    return spark.read.parquet(output)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages with their text lower-cased and every character outside a-z made a space."""
    return ix.normalize_text(tb.passages(spark, tables_dir, "passage_id", "doc", "text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(doc, word)`` row per word occurrence in the passages."""
    return ix.tokenize(tb.passages(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each document of the passages (only occurring pairs)."""
    return _passage_counts(spark, tables_dir)


def render_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages' index as report rows ``(word, pos, line)``: the word at pos 0, then its postings."""
    return ix.render_index(passage_index(spark, tables_dir))


def top_k_postings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each word's ``k`` most frequent documents, for result pages and index pruning."""
    return ix.top_k_postings(_passage_counts(spark, tables_dir), k)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per word (posting-list length), the input of idf-style weights."""
    return ix.document_frequency(_passage_counts(spark, tables_dir))


def collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary ranked by total occurrences, for stop-word lists and vocabulary cuts."""
    return ix.collection_frequency(_single_words(spark, tables_dir))


def doc_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: passages, words, distinct words and passages without words."""
    return st.doc_token_totals(tb.passages(spark, tables_dir))


def doc_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Forward index: each document's ``k`` most frequent words."""
    return st.doc_top_words(_passage_counts(spark, tables_dir), k)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: documents, non-ASCII documents, tokens, vocabulary, postings, longest list."""
    return st.corpus_stats(tb.passages(spark, tables_dir))


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring exactly once in the corpus, with their document (typo and noise candidates)."""
    return st.hapax_words(_single_words(spark, tables_dir))


def single_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose posting list has one document, with it and the count."""
    return st.single_document_words(_passage_counts(spark, tables_dir))


def postings_for_words(
    spark: SparkSession, tables_dir: str, queries: Sequence[str] = tuple(st.DEFAULT_QUERIES)
) -> DataFrame:
    """Split each query string by the index's word rule and return its words' ranked postings."""
    strings = list(queries)
    words = st.query_words(spark, strings)
    # Each query string holds at most about half its length in words.
    bound = sum(len(q) // 2 + 1 for q in strings)
    # Only the query words are counted and ranked: the filter runs below the first count.
    wanted = words.select("word").distinct()
    if bound <= st.BROADCAST_QUERY_WORDS:
        wanted = F.broadcast(wanted)
    tokens = ix.tokenize(tb.passages(spark, tables_dir)).join(wanted, "word", "left_semi")
    return st.postings_for_words(ix.rank_postings(ix.term_counts(tokens)), words, query_words=bound)


def posting_list_prefix_lookup(
    spark: SparkSession, tables_dir: str, prefixes: Sequence[str] = st.DEFAULT_PREFIXES, index: str | None = None
) -> DataFrame:
    """Ranked postings of every word starting with a prefix, from an index saved at ``index``.

    Without ``index`` the passages are indexed and saved first.
    """
    saved = spark.read.parquet(index) if index else build_index_from_table(spark, tables_dir)
    return st.postings_for_prefixes(saved, prefixes)


DEFAULT_SEARCHES = ("Kie's", "korra, DAFF", "brask-holm", "mérlin", "42 !!")


def saved_index_search(
    spark: SparkSession, tables_dir: str, queries: Sequence[str] = DEFAULT_SEARCHES, index: str | None = None
) -> DataFrame:
    """Documents holding any word of a query, by relevance, from a search index saved at ``index``.

    Without ``index`` the passages are indexed and saved first.
    """
    if index is None:
        index = work_dir(spark, "search-index")
        search_index.save_search_index(_passage_counts(spark, tables_dir), index)
    return search_index.search(spark, index, queries)


def word_collocations(spark: SparkSession, tables_dir: str, least: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side clearly more often than chance: names and set phrases."""
    stored = work_dir(spark, "word-pairs")
    st.word_pairs(tb.passages(spark, tables_dir, "text")).write.parquet(stored)
    return st.word_collocations(spark.read.parquet(stored), least)


def similar_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each document, the ``k`` others most alike in their use of words, for "see also" lists and grouping."""
    stored = work_dir(spark, "word-weights")
    similar.word_weights(_passage_counts(spark, tables_dir)).write.parquet(stored)
    return similar.most_similar(spark.read.parquet(stored), k)


def likely_misspellings(spark: SparkSession, tables_dir: str, distance: int = 2, ratio: int = 100) -> DataFrame:
    """Rare words that are probably misspellings, each with the common word meant, to clean scanned or typed text."""
    stored = work_dir(spark, "vocabulary")
    totals = _single_words(spark, tables_dir).groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))
    totals.write.parquet(stored)
    return spelling.likely_misspellings(spark.read.parquet(stored), distance, ratio)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass estimate of the vocabulary size (HyperLogLog) and the exact token count."""
    return st.approx_vocabulary_size(ix.tokenize(tb.passages(spark, tables_dir)))


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, an estimate of its document count in bounded memory per word."""
    return st.approx_document_frequency(ix.tokenize(tb.passages(spark, tables_dir)))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with estimated counts, in one pass."""
    return st.heavy_hitter_words(ix.tokenize(tb.passages(spark, tables_dir)), share)


def posting_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of posting-list length, for sizing and skew planning."""
    return st.posting_length_quantiles(_passage_counts(spark, tables_dir))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum every batch of ``batch_counts`` per (word, doc)."""
    return ix.merge_counts(tb.batch_counts(spark, tables_dir, "word", "doc", "cnt"))


def rank_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the rows of ``batch_counts`` as postings, nothing summed."""
    return ix.rank_postings(tb.batch_counts(spark, tables_dir, "word", "doc", "cnt"))


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's postings from ``batch_counts`` as one ordered array."""
    return ix.posting_lists(tb.batch_counts(spark, tables_dir, "word", "doc", "cnt"))


def line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the files in ``chapter_files`` with their byte offsets."""
    return fl.line_offsets(tb.chapter_files(spark, tables_dir, "path", "content"))


def positional_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional index of ``chapter_files``: per word, the files and line byte offsets holding it."""
    lines = fl.line_offsets(tb.chapter_files(spark, tables_dir, "path", "content"))
    return ix.positional_postings(lines)


DEFAULT_PHRASES = ("Kie, ko", "ko-ko", "Quill Fen", "korra", "42 !!")


def phrase_concordance(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Every place in ``chapter_files`` where a phrase occurs, with the words around it."""
    lines = fl.line_offsets(tb.chapter_files(spark, tables_dir, "path", "content"))
    return concordance.find_phrases(lines, phrases)


def validate_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of ``chapter_files`` before indexing: hidden, compressed, undecodable, same-named files."""
    return fl.validate_files(tb.chapter_files(spark, tables_dir, "path", "content"))


def validate_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blank or malformed line of ``count_lines`` with its problem.

    Rows repeated with the same (path, line_no) are one line.
    """
    lines = tb.count_lines(spark, tables_dir, "path", "line_no", "line")
    bad = cf.malformed_lines(cf.parse_counts(lines), include_blank=True)
    # Copies are whole equal rows, so only the few bad lines need de-duplicating.
    return bad.select("path", "line_no", "line", "problem").dropDuplicates(["path", "line_no"])


def write_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the passages' term counts as count files; returns the lines read back."""
    output = output or work_dir(spark, "counts")
    rp.require_new_paths(spark, [output])
    cf.write_counts(_saved_counts(spark, tables_dir), output)
    return rp.read_written_lines(spark, output).select("line_no", "line")


def write_index(
    spark: SparkSession, tables_dir: str, output: str | None = None, shards: int | None = None
) -> DataFrame:
    """Write the passages' ranked report as text; returns the lines read back."""
    output = output or work_dir(spark, "report")
    rp.require_new_paths(spark, [output])
    ranked = passage_index(spark, tables_dir, save_counts=True)
    rp.write_index(ranked, output, shards, in_order=ranks_in_order(spark))
    return rp.read_written_lines(spark, output).select("line_no", "line")


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed columns the revision jobs use."""
    return tb.doc_revisions(spark, tables_dir, "revision_id", "doc", "revision", "action", "event_time", "text")


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current text of every live document in the revision feed."""
    return rv.current_documents(_revisions(spark, tables_dir))


def revision_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event of the revision feed: copies, arrival lag, lateness and out-of-order arrival."""
    feed = tb.doc_revisions(spark, tables_dir, "revision_id", "doc", "revision", "action", "event_time", "arrived_at")
    return rv.feed_audit(feed)


def index_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose count changes when the revision feed is applied to the passages index."""
    return rv.count_changes(_passage_counts(spark, tables_dir), _revisions(spark, tables_dir))


def index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count that the revision feed's documents ever had, with the time it stood."""
    return history.index_history(_revisions(spark, tables_dir))


def reindex_revised_documents(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build the passages' count table, apply the revision feed to it, and rank it.

    ``table``: where the count table lives (a fresh folder by default).
    """
    table = table or work_dir(spark, "doc-index")
    it.create(_passage_counts(spark, tables_dir), table)
    it.apply_revisions(spark, table, _revisions(spark, tables_dir))
    return it.read_ranked(spark, table)


def cumulative_batch_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Running totals after every batch, stored per batch; returns them as stored."""
    output = output or work_dir(spark, "batch-snapshots")
    totals = bt.running_totals(tb.batch_counts(spark, tables_dir, "batch_id", "word", "doc", "cnt"))
    bt.write_snapshots(totals, output)
    return spark.read.parquet(output).select(F.col("batch_id").cast("long"), "word", "doc", "total")


def count_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-file keys whose valid lines give different counts.

    Repeated copies of a line change no distinct count, minimum or maximum, so
    they need no de-duplicating shuffle.
    """
    return cf.key_conflicts(tb.count_lines(spark, tables_dir, "path", "line"))


def run_key_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder of ``count_lines``: keys, total count and keys shared with other runs.

    Copies of a line (equal path and line number) count once.
    """
    lines = tb.count_lines(spark, tables_dir, "path", "line_no", "line").dropDuplicates(["path", "line_no"])
    return cf.run_key_summary(lines.select("path", "line"))
