"""Physical plans: partial aggregation, pruned scans, group limits, balanced ranking."""

from __future__ import annotations

from lexirank.plans import tables
from lexirank.sources.countfiles import write_counts
from tests.helpers import data_dir


def _plan(df) -> str:
    """The final adaptive plan, once the DataFrame itself has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_counts_aggregate_before_the_shuffle_and_read_two_columns(spark):
    plan = _plan(tables.term_counts(spark, data_dir("sf0.01")))
    assert "partial_count(1)" in plan
    assert "ReadSchema: struct<doc:string,text:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_each_word_before_the_shuffle(spark):
    plan = _plan(tables.top_k_postings(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ranking_range_partitions_the_postings(spark):
    plan = _plan(tables.rank_postings(spark, data_dir("sf0.01")))
    assert "rangepartitioning(word" in plan
    assert "ReusedExchange" in plan


def test_lookup_broadcasts_the_query_words(spark):
    plan = _plan(tables.postings_for_words(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_revision_audit_filters_nothing_it_does_not_need(spark):
    plan = _plan(tables.revision_feed_audit(spark, data_dir("sf0.01")))
    assert "text" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_word_lookup_filters_before_counting(spark):
    plan = tables.postings_for_words(spark, data_dir("sf0.001"), ["pear"])._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    count = max(i for i, line in enumerate(lines) if "Aggregate" in line and "doc" in line)
    assert any("LeftSemi" in line for line in lines[count:])


def test_prefix_lookup_filters_the_scan_of_the_saved_index(spark):
    found = tables.posting_list_prefix_lookup(spark, data_dir("sf0.001"), ["br", "Ko"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(word,br)" in plan and "StringStartsWith(word,ko)" in plan


def test_collocations_split_the_text_into_words_only_once(spark):
    plan = _plan(tables.word_collocations(spark, data_dir("sf0.001")))
    assert "regexp_extract_all" not in plan and "ReadSchema: struct<first:string,second:string,cnt:bigint>" in plan


def test_written_counts_are_sorted_from_a_saved_table(spark, monkeypatch):
    sorted_tables = []
    monkeypatch.setattr(tables.cf, "write_counts", lambda counts, output: sorted_tables.append(counts) or write_counts(counts, output))
    tables.write_counts(spark, data_dir("sf0.001"))
    assert "regexp_extract_all" not in sorted_tables[0]._jdf.queryExecution().optimizedPlan().toString()
