"""Jobs on the count files of earlier runs, against counts worked out by hand."""

from __future__ import annotations

import os

import pytest

from lexirank.plans import jobs

# Made-up count files of two runs: a key in both, a word with a tie, and malformed lines.
RUNS = {
    "run1": "cat-a\t2\ncat-b\t5\nbroken\ndog-a\t1\n\n",
    "run2": "cat-a\t3\ncat-c\t5\ndog-a\tmany\ndog-b 4\n",
}


@pytest.fixture
def runs(tmp_path):
    for run, text in RUNS.items():
        folder = tmp_path / "in" / run
        folder.mkdir(parents=True)
        (folder / "part-r-00000").write_text(text)
    return ",".join(str(tmp_path / "in" / run) for run in RUNS)


def _problems(spark, quarantine):
    return sorted((os.path.basename(os.path.dirname(r.path)), r.line_no, r.problem) for r in spark.read.parquet(quarantine).collect())


BAD = [("run1", 2, "no_hyphen"), ("run2", 2, "bad_count")]


def test_merging_runs_sums_each_key_once(spark, runs, tmp_path):
    output, quarantine = str(tmp_path / "merged"), str(tmp_path / "bad")
    merged = jobs.merge_count_runs(spark, runs, output, quarantine)
    assert sorted((r.word, r.doc, r.cnt) for r in merged.collect()) == [
        ("cat", "a", 5), ("cat", "b", 5), ("cat", "c", 5), ("dog", "a", 1), ("dog", "b", 4)
    ]
    assert sorted(r.value for r in spark.read.text(output).collect()) == ["cat-a\t5", "cat-b\t5", "cat-c\t5", "dog-a\t1", "dog-b\t4"]
    assert _problems(spark, quarantine) == BAD
    with pytest.raises(Exception, match="exist"):
        jobs.merge_count_runs(spark, runs, output)


def test_ranking_runs_keeps_every_valid_line(spark, runs, tmp_path):
    output, quarantine = str(tmp_path / "report"), str(tmp_path / "bad")
    jobs.rank_counts_job(spark, runs, output, quarantine)
    lines = [r.line for r in sorted(jobs.written_report(spark, output).collect(), key=lambda r: (r.file, r.line_no))]
    assert lines == ["cat", "<b,\t5>", "<c,\t5>", "<a,\t3>", "<a,\t2>", "dog", "<b,\t4>", "<a,\t1>"]
    assert _problems(spark, quarantine) == BAD
