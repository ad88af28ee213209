"""Count-file line parsing, including the malformed cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from lexirank.sources import countfiles as cf

LINES = [
    ("abode-chap16", ("abode", "chap16", 0, None)),
    ("  a-x\t-4", ("a", "x", -4, None)),
    ("a-chap-01\t3", ("a", "chap-01", 3, None)),
    ("a-my file\t3", ("a", "my file", 3, None)),
    ("a-x\t3000000000", ("a", "x", 3000000000, None)),
    ("a-x 7", ("a", "x", 7, None)),
    ("a-x\t5 extra fields", ("a", "x", 5, None)),
    ("   ", (None, None, None, "blank")),
    ("", (None, None, None, "blank")),
    ("abode\t3", (None, None, None, "no_hyphen")),
    ("abode-\t3", ("abode", "", None, "empty_doc")),
    ("-chap1\t3", ("", "chap1", 3, None)),
    ("a-x\tNaN", ("a", "x", None, "bad_count")),
    ("a-x\t12x", ("a", "x", None, "bad_count")),
    ("a-x\t12345678901234567890", ("a", "x", None, "bad_count")),
]


def test_parse_counts(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "i int, line string")
    got = {r.i: (r.word, r.doc, r.cnt, r.problem) for r in cf.parse_counts(df).collect()}
    for i, (line, expected) in enumerate(LINES):
        if expected[3] == "blank":
            assert got[i][3] == "blank", line
        elif expected[3] is not None:
            assert got[i][3] == expected[3], line
        else:
            assert got[i] == expected, line


def test_filtering_parsed_lines_parses_each_line_once(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(line,) for line, _ in LINES], "line string").write.parquet(path)
    parsed = cf.parse_counts(spark.read.parquet(path))
    for kept in (cf.valid_counts(parsed), cf.malformed_lines(parsed)):
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace(line") == 1


def test_strict_mode_fails_on_a_malformed_line(spark):
    df = spark.createDataFrame([("a-x\t1",), ("a-x\tNaN",)], "line string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        cf.valid_counts(cf.parse_counts(df), strict=True).collect()


def test_write_then_read_round_trip(spark, tmp_path):
    counts = spark.createDataFrame(
        [("a", "chap-1", 2), ("a", "my file.txt", 1), ("b", "x", 3000000000)], "word string, doc string, cnt long"
    )
    out = str(tmp_path / "counts")
    cf.write_counts(counts, out)
    back = cf.read_counts(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_write_counts_rejects_unwritable_doc_names(spark, tmp_path):
    counts = spark.createDataFrame([("a", "bad\tname", 1)], "word string, doc string, cnt long")
    with pytest.raises((PySparkException, Py4JJavaError)):
        cf.write_counts(counts, str(tmp_path / "counts"))
