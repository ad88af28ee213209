"""Each table job against its DuckDB reference statement on the sf0.01 tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexirank.plans import tables
from lexirank.plans.reference import reference_sql
from tests.helpers import data_dir, duckdb_rows, rows_of

CASES = [
    (tables.build_index_from_table, "ranked_index"),
    (tables.normalize_text, "normalized_text"),
    (tables.tokenize, "tokenize"),
    (tables.term_counts, "term_counts"),
    (tables.rank_postings, "ranked_batch_postings"),
    (tables.posting_lists, "batch_posting_lists"),
    (tables.render_index, "report_lines"),
    (tables.merge_counts, "merged_batch_counts"),
    (tables.document_frequency, "document_frequency"),
    (tables.collection_frequency, "collection_frequency"),
    (tables.top_k_postings, "top_postings"),
    (tables.doc_token_totals, "doc_token_totals"),
    (tables.doc_top_words, "doc_top_words"),
    (tables.corpus_stats, "corpus_stats"),
    (tables.hapax_words, "hapax_words"),
    (tables.single_document_words, "single_document_words"),
    (tables.postings_for_words, "query_postings"),
    (tables.current_documents, "current_documents"),
    (tables.revision_feed_audit, "revision_feed_audit"),
    (tables.index_diff, "revision_count_changes"),
    (tables.reindex_revised_documents, "revised_index"),
    (tables.cumulative_batch_merge, "running_batch_totals"),
    (tables.validate_count_lines, "count_line_problems"),
    (tables.count_key_conflicts, "count_key_conflicts"),
    (tables.run_key_summary, "run_key_summary"),
    (tables.posting_list_prefix_lookup, "prefix_postings"),
    (tables.index_history, "index_history"),
    (tables.likely_misspellings, "likely_misspellings"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collocations_match_reference(spark, scale):
    folder = data_dir(scale)
    got = {r[:3]: r[3:] for r in rows_of(tables.word_collocations(spark, folder))}
    expected = {r[:3]: r[3:] for r in duckdb_rows(reference_sql("word_collocations"), folder)}
    assert got and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_collocations_of_null_short_and_repeated_texts(spark, tmp_path):
    folder = str(tmp_path)
    texts = [None, "", "pear", "pear pear"] + ["Old Bridge"] * 20 + ["old\nbridge, a mill"] * 5 + ["a mill a bridge"] * 9
    pq.write_table(pa.table({"doc": ["ch1"] * len(texts), "text": texts}), f"{folder}/passages.parquet")
    got = {r[:3]: r[3:] for r in rows_of(tables.word_collocations(spark, folder))}
    expected = {r[:3]: r[3:] for r in duckdb_rows(reference_sql("word_collocations"), folder)}
    assert ("old", "bridge", 25) in got and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_matches_reference(spark, scale):
    folder = data_dir(scale)
    got = {r[:3]: r[3:] for r in rows_of(tables.saved_index_search(spark, folder))}
    expected = {r[:3]: r[3:] for r in duckdb_rows(reference_sql("relevance_search"), folder)}
    assert got and got.keys() == expected.keys()
    assert all(got[k][0] == pytest.approx(expected[k][0]) for k in got)
    for query in {k[0] for k in got}:
        ranked = sorted((pos, score) for k, (score, pos) in got.items() if k[0] == query)
        assert [pos for pos, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a >= b for (_, a), (_, b) in zip(ranked, ranked[1:]))
