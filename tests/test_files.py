"""Text-file sources and sinks on small folders built by the test."""

from __future__ import annotations

import gzip
import os

import pytest

from lexirank.operators import index as ix
from lexirank.operators.ranking import ranks_in_order
from lexirank.plans import jobs
from lexirank.sources import files as fl
from lexirank.sources import reports as rp
from lexirank.sources.textlines import numbered_lines


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


@pytest.fixture
def folder(tmp_path):
    root = str(tmp_path / "in")
    # Made-up chapter files with odd names, line ends and encodings.
    _write(root, "a/chap1", b"One two\r\ntwo\rcaf\xc3\xa9\n\nlast")
    _write(root, "b/chap1", b"two\n")
    _write(root, "a/lang=xx/my file+1%.txt", b"\xef\xbb\xbfhello\n")
    _write(root, "a/bad", b"ok \xff ok\n")
    _write(root, "a/zipped.gz", gzip.compress(b"zip zap\nzip\n"))
    _write(root, "a/_SUCCESS", b"")
    _write(root, "a/.chap1.crc", b"\x00\x01junk")
    _write(root, "a/empty", b"")
    return root


def test_line_offsets_of_one_file(spark):
    files = spark.createDataFrame([("/x/f", bytearray(b"one\r\ntwo\rcaf\xc3\xa9\n\nlast"))], "path string, content binary")
    got = [(r.byte_offset, r.text) for r in fl.line_offsets(files).orderBy("byte_offset").collect()]
    assert got == [(0, "one"), (5, "two"), (9, "café"), (15, ""), (16, "last")]


def test_read_corpus(spark, folder):
    rows = sorted((r.doc, r.text) for r in fl.read_corpus(spark, folder).collect())
    assert ("chap1", "café") in rows and rows.count(("chap1", "two")) == 2
    assert ("my file+1%.txt", "hello") in rows
    assert ("bad", "ok � ok") in rows
    assert ("zipped.gz", "zip zap") in rows
    assert not any(doc.startswith(("_", ".")) for doc, _ in rows)
    assert not any(doc == "empty" for doc, _ in rows)


def test_read_corpus_takes_a_comma_separated_list(spark, folder):
    both = fl.read_corpus(spark, f"{folder}/a/chap1,{folder}/b/chap1").collect()
    assert len(both) == 6


def test_numbered_lines(spark, folder):
    got = {(os.path.basename(r.path), r.line_no): r.line for r in numbered_lines(spark, [folder]).collect()}
    assert got[("chap1", 3)] == "" and got[("chap1", 4)] == "last"


@pytest.fixture
def small_blocks(spark):
    """Files are read in many blocks, and no table counts as small."""
    changed = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_written_lines_are_numbered_over_all_blocks_without_sorting_them(spark, small_blocks, tmp_path):
    parts = [[f"line {i}" for i in range(30)], [], ["", "", "x"], ["last"] * 25]
    for i, part in enumerate(parts):
        _write(str(tmp_path), f"part-{i:05}", "".join(f"{line}\n" for line in part).encode())
    numbered = rp.read_written_lines(spark, str(tmp_path))
    got = sorted((r.line_no, r.file, r.line) for r in numbered.collect())
    expected = [(f"part-{i:05}", line) for i, part in enumerate(parts) for line in part]
    assert got == [(n, *row) for n, row in enumerate(expected)]
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_a_report_in_order_is_written_as_it_comes(spark, tmp_path):
    # Not in word order, to show that nothing sorts the rows again.
    ranked = spark.createDataFrame([("b", "d1", 2, 1), ("b", "d2", 1, 2), ("a", "d1", 1, 1)], "word string, doc string, cnt long, pos long")
    written = {}
    for in_order in (True, False):
        out = str(tmp_path / f"report-{in_order}")
        rp.write_index(ranked, out, in_order=in_order)
        written[in_order] = [r.line for r in rp.read_written_lines(spark, out).orderBy("line_no").collect()]
    assert written[True] == ["b", "<d1,\t2>", "<d2,\t1>", "a", "<d1,\t1>"]
    assert written[False] == ["a", "<d1,\t1>", "b", "<d1,\t2>", "<d2,\t1>"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_the_written_index_is_in_order_by_either_way_of_ranking(spark, tmp_path, reuse):
    # "hot" stands in every document, so that its postings span many partitions.
    counts = spark.createDataFrame([(w, f"d{i}", i % 3) for i in range(200) for w in ("hot", f"w{i % 7}")], "word string, doc string, cnt long")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rp.write_index(ix.rank_postings(counts), str(tmp_path / "report"), in_order=ranks_in_order(spark))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    got = [r.line for r in rp.read_written_lines(spark, str(tmp_path / "report")).orderBy("line_no").collect()]
    rows = sorted((r.word, -r.cnt, r.doc) for r in counts.collect())
    expected = [line for w in sorted({r[0] for r in rows}) for line in [w, *(f"<{d},\t{-n}>" for x, n, d in rows if x == w)]]
    assert got == expected


def test_build_index_end_to_end(spark, folder, tmp_path):
    out, counts = str(tmp_path / "report"), str(tmp_path / "counts")
    jobs.build_index(spark, folder, out, counts_path=counts)
    lines = [r.line for r in jobs.written_report(spark, out).orderBy("line_no").collect()]
    i = lines.index("two")
    assert lines[i + 1] == "<chap1,\t3>"
    count_lines = [r.value for r in spark.read.text(counts).collect()]
    assert "two-chap1\t3" in count_lines
    with pytest.raises(FileExistsError):
        jobs.build_index(spark, folder, out)
    with pytest.raises(ValueError):
        jobs.build_index(spark, "", str(tmp_path / "other"))


def test_sharded_report_keeps_each_word_in_one_shard(spark, folder, tmp_path):
    out = str(tmp_path / "shards")
    jobs.build_index(spark, folder, out, shards=3)
    lines = rp.read_written_lines(spark, out).collect()
    files = {r.file for r in lines}
    assert 1 <= len(files) <= 3
    words_in = {}
    current = {}
    for r in sorted(lines, key=lambda r: r.line_no):
        if not r.line.startswith("<"):
            current[r.file] = r.line
            words_in.setdefault(r.line, set()).add(r.file)
    assert all(len(v) == 1 for v in words_in.values())


# A small made-up corpus of three chapters with its exact count file and report.
GOLDEN_FILES = {
    "chap01": b"The cat, the HAT.\nA cat's hat-trick!\n",
    "chap02": b"the the the\n\nA dog; 42 cats\n",
    "chap10": b"Cat cat THE the",
}
GOLDEN_COUNTS = """a-chap01\t1
a-chap02\t1
cat-chap01\t2
cat-chap10\t2
cats-chap02\t1
dog-chap02\t1
hat-chap01\t2
s-chap01\t1
the-chap01\t2
the-chap02\t3
the-chap10\t2
trick-chap01\t1
"""
GOLDEN_REPORT = """a
<chap01,\t1>
<chap02,\t1>
cat
<chap01,\t2>
<chap10,\t2>
cats
<chap02,\t1>
dog
<chap02,\t1>
hat
<chap01,\t2>
s
<chap01,\t1>
the
<chap02,\t3>
<chap01,\t2>
<chap10,\t2>
trick
<chap01,\t1>
"""


def _concat_parts(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def test_golden_counts_and_report(spark, tmp_path):
    root = str(tmp_path / "golden")
    for name, data in GOLDEN_FILES.items():
        _write(root, name, data)
    out, counts = str(tmp_path / "report"), str(tmp_path / "counts")
    jobs.build_index(spark, root, out, counts_path=counts)
    assert _concat_parts(counts) == GOLDEN_COUNTS
    assert _concat_parts(out) == GOLDEN_REPORT


def test_binary_files_give_line_offsets(spark, folder):
    lines = fl.line_offsets(fl.read_binary_files(spark, folder))
    got = {(r.doc, r.byte_offset): r.text for r in lines.collect()}
    assert got[("chap1", 9)] == "two" and got[("chap1", 13)] == "café" and got[("chap1", 20)] == "last"
    assert got[("my file+1%.txt", 0)] == "hello"
    assert got[("zipped.gz", 8)] == "zip"
    assert not any(doc.startswith(("_", ".")) for doc, _ in got)


def test_incremental_updates_commit_new_versions(spark, tmp_path):
    initial = str(tmp_path / "initial")
    _write(initial, "part-r-00000", b"cat-chap1\t2\nbad line\ndog-chap2\t1\n")
    store = str(tmp_path / "store")
    new = spark.createDataFrame([("chap1", "Cat dog"), ("chap3", "dog")], "doc string, text string")
    first = {(r.word, r.doc): (r.cnt, r.pos) for r in jobs.incremental_index_update(spark, store, new, initial=initial).collect()}
    assert first == {("cat", "chap1"): (3, 1), ("dog", "chap1"): (1, 1), ("dog", "chap2"): (1, 2), ("dog", "chap3"): (1, 3)}
    v1 = jobs.current_version(spark, store)
    second = jobs.incremental_index_update(spark, store, new.filter("doc = 'chap3'"))
    assert {(r.word, r.doc): r.cnt for r in second.collect()}[("dog", "chap3")] == 2
    v2 = jobs.current_version(spark, store)
    assert v1 != v2 and os.path.isdir(v1.removeprefix("file:"))


def test_a_repeated_update_changes_nothing_and_unfinished_or_competing_ones_are_safe(spark, tmp_path):
    initial, store = str(tmp_path / "initial"), str(tmp_path / "store")
    _write(initial, "part-r-00000", b"cat-chap1\t2\n")
    new = spark.createDataFrame([("chap1", "cat")], "doc string, text string")
    for _ in range(2):
        got = jobs.incremental_index_update(spark, store, new, initial=initial, update_id="monday").collect()
        assert [(r.word, r.cnt) for r in got] == [("cat", 3)]
    base = jobs.current_version(spark, store)
    _write(store, f"{jobs.COMMIT_PREFIX}00000007", b"")
    assert jobs.current_version(spark, store) == base
    with pytest.raises(RuntimeError, match="another update"):
        jobs._commit(spark, store, "v-late", "tuesday", base=None)
    assert jobs.current_version(spark, store) == base
    assert not [name for name in os.listdir(store) if name.startswith("_pending")]


def test_only_a_byte_order_mark_at_the_file_start_is_dropped(spark, tmp_path):
    _write(str(tmp_path), "marked.txt", b"\xef\xbb\xbffirst\n\xef\xbb\xbfsecond\n")
    assert sorted(r.text for r in fl.read_corpus(spark, str(tmp_path)).collect()) == ["first", "﻿second"]


def test_the_audit_reports_a_damaged_gzip_file(spark):
    whole = gzip.compress(b"one\ntwo\n")
    rows = [("/in/cut.gz", whole[:-9]), ("/in/whole.gz", whole), ("/in/no.gz", b"plain text")]
    got = {r.doc: (r.bytes, r.lines, r.invalid_utf8) for r in fl.validate_files(spark.createDataFrame(rows, "path string, content binary")).collect()}
    assert got == {"cut.gz": (None, None, True), "whole.gz": (8, 2, False), "no.gz": (None, None, True)}
