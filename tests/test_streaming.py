"""Streaming jobs: restarts, replays, late and repeated events, on small inputs."""

from __future__ import annotations

import datetime as dt
import os

from lexirank.sources import index_table as it
from lexirank.streaming import alerts
from lexirank.streaming import jobs as sj
from lexirank.streaming.batchlog import BatchLog
from tests.helpers import rows_of

COUNTS = "batch_id long, word string, doc string, cnt long"
FEED = (
    "revision_id long, doc string, revision long, action string, "
    "event_time timestamp, arrived_at timestamp, text string"
)


def _wait(q):
    for query in q if isinstance(q, list) else [q]:
        query.awaitTermination()
        assert query.exception() is None


def test_merge_stream_restarts_without_double_counting(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    first = [(1, "a", "x", 2), (1, "a", "x", 2), (1, "b", "omnibus", 5)]
    second = [(2, "a", "x", 1), (2, "c", "y", 3000000000)]
    spark.createDataFrame(first, COUNTS).write.parquet(os.path.join(src, "p0"))

    def run():
        stream = spark.readStream.schema(COUNTS).option("recursiveFileLookup", "true").parquet(src)
        _wait(sj.merge_count_stream(spark, stream, table, ckpt))

    run()
    assert rows_of(sj.current_totals(spark, table)) == rows_of(
        spark.createDataFrame([("a", "x", 4), ("b", "omnibus", 5)], "word string, doc string, cnt long")
    )
    run()  # nothing new: a restart must not add anything
    assert sj.compact_totals(spark, table) is not None
    spark.createDataFrame(second, COUNTS).write.parquet(os.path.join(src, "p1"))
    run()
    got = {(r.word, r.doc): r.cnt for r in sj.current_totals(spark, table).collect()}
    assert got == {("a", "x"): 5, ("b", "omnibus"): 5, ("c", "y"): 3000000000}


def test_batch_log_replay_writes_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), sj.TOTALS)
    df = spark.createDataFrame([("a", "x", 1)], "word string, doc string, cnt long")
    log.write(df, 7)
    log.write(df, 7)
    assert log.read().count() == 1


def _feed(rows):
    t0 = dt.datetime(2025, 3, 1, 12)
    return [
        (rid, doc, rev, action, t0 + dt.timedelta(days=ev), t0 + dt.timedelta(days=arr), text)
        for rid, doc, rev, action, ev, arr, text in rows
    ]


# Made-up change feed: a late older revision, a repeated delivery, a delete
# followed by a re-creation, and a document deleted for good.
FEED_ROWS = [
    (1, "d1", 1, "upsert", 0, 0, "apple apple pear"),
    (2, "d1", 3, "upsert", 2, 2, "kiwi"),
    (3, "d2", 1, "upsert", 0, 0, "pear"),
    (4, "d2", 2, "delete", 1, 1, None),
    (5, "d2", 3, "upsert", 3, 3, "Pear PEAR fig"),
    (6, "d3", 1, "upsert", 0, 1, "plum"),
    (7, "d3", 2, "delete", 1, 2, None),
    (8, "d1", 2, "upsert", 1, 25, "late late text"),
    (8, "d1", 2, "upsert", 1, 25, "late late text"),
]


def _stage_feed(spark, root, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(_feed(rows), FEED).write.parquet(os.path.join(root, f"p{i}"))
        yield


def test_revision_index_depends_only_on_the_set_of_events(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "index"), str(tmp_path / "ckpt")
    parts = [FEED_ROWS[:3], FEED_ROWS[3:6], FEED_ROWS[6:]]
    for i, _ in enumerate(_stage_feed(spark, src, parts)):
        stream = spark.readStream.schema(FEED).option("recursiveFileLookup", "true").parquet(src)
        _wait(sj.revision_index_stream(spark, stream, table, ckpt))
        if i == 1:
            sj.compact_revision_index(spark, table)
    got = {(r.word, r.doc): (r.cnt, r.pos) for r in sj.current_revision_index(spark, table).collect()}
    assert got == {("kiwi", "d1"): (1, 1), ("pear", "d2"): (2, 1), ("fig", "d2"): (1, 1)}


def test_daily_counts_count_each_event_once_in_its_own_day(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    parts = [FEED_ROWS[:5], FEED_ROWS[5:8], FEED_ROWS[8:]]
    for _ in _stage_feed(spark, src, parts):
        stream = spark.readStream.schema(FEED).option("recursiveFileLookup", "true").parquet(src)
        _wait(sj.daily_term_count_stream(spark, stream, table, ckpt))
    got = {(str(r.day), r.word): (r.cnt, r.events) for r in sj.current_daily_counts(spark, table).collect()}
    assert got[("2025-03-01", "pear")] == (2, 2)
    assert got[("2025-03-02", "late")] == (2, 1)
    assert got[("2025-03-01", "apple")] == (2, 1)
    assert ("2025-03-02", "text") in got and got[("2025-03-02", "text")] == (1, 1)


def _counts(spark, table):
    return {(r.word, r.doc): r.cnt for r in it.read_counts(spark, table).collect()}


def test_index_update_writes_only_revised_documents_and_reruns_cleanly(spark, tmp_path):
    table = str(tmp_path / "index")
    base = spark.createDataFrame(
        [("pear", "d2", 7), ("plum", "d3", 1), ("apple", "other", 2)], "word string, doc string, cnt long"
    )
    it.create(base, table)
    feed = spark.createDataFrame(_feed(FEED_ROWS), FEED)
    it.apply_revisions(spark, table, feed)
    once = rows_of(it.read_ranked(spark, table))
    added = spark.read.parquet(f"{table}/postings").where("update != ''")
    assert "other" not in {r.doc for r in added.collect()}
    n = added.count()
    it.apply_revisions(spark, table, feed)
    assert rows_of(it.read_ranked(spark, table)) == once
    assert spark.read.parquet(f"{table}/postings").where("update != ''").count() == n
    assert _counts(spark, table) == {("apple", "other"): 2, ("kiwi", "d1"): 1, ("pear", "d2"): 2, ("fig", "d2"): 1}


def test_index_updates_give_the_same_table_in_any_order(spark, tmp_path):
    base = spark.createDataFrame([("pear", "d1", 7), ("plum", "d2", 1)], "word string, doc string, cnt long")
    versions = "doc string, revision long, action string, event_time timestamp, text string"
    feeds = [
        spark.createDataFrame([("d1", 1, "upsert", None, "old old"), ("d2", 5, "delete", None, None)], versions),
        spark.createDataFrame([("d1", 2, "upsert", None, "new"), ("d2", 4, "upsert", None, "gone")], versions),
    ]
    for name, order in (("ahead", feeds), ("back", feeds[::-1])):
        table = str(tmp_path / name)
        it.create(base, table)
        for feed in order:
            it.apply_revisions(spark, table, feed)
        assert _counts(spark, table) == {("new", "d1"): 1}
        # What an update that never finished has left: postings without a version.
        left = spark.createDataFrame([("half", "d1", 3, "unfinished")], "word string, doc string, cnt long, update string")
        left.write.mode("append").parquet(f"{table}/postings")
        assert _counts(spark, table) == {("new", "d1"): 1}
        it.compact(spark, table, table + "-compact")
        assert spark.read.parquet(f"{table}-compact/postings").count() == 1
        it.apply_revisions(spark, table + "-compact", feeds[0])
        assert _counts(spark, table + "-compact") == {("new", "d1"): 1}


def test_batch_snapshots_give_totals_as_of_a_batch(spark, tmp_path):
    from lexirank.operators.batches import running_totals, snapshot_after, write_snapshots

    rows = [(1, "a", "x", 2), (1, "a", "x", 1), (2, "a", "x", 4), (2, "b", "y", 1), (3, "b", "y", 5)]
    out = str(tmp_path / "snaps")
    write_snapshots(running_totals(spark.createDataFrame(rows, COUNTS)), out)
    after = {b: {(r.word, r.doc): r.cnt for r in snapshot_after(spark, out, b).collect()} for b in (1, 2, 3)}
    assert after[1] == {("a", "x"): 3}
    assert after[2] == {("a", "x"): 7, ("b", "y"): 1}
    assert after[3] == {("a", "x"): 7, ("b", "y"): 6}


def test_count_file_stream_sums_runs_and_numbers_bad_lines(spark, tmp_path):
    src, table = str(tmp_path / "runs"), str(tmp_path / "totals")
    quarantine, ckpt = str(tmp_path / "bad"), str(tmp_path / "ckpt")
    # Made-up count files of two earlier runs, with malformed lines among them.
    runs = {
        "run1Temp/part-r-00000": "a-x\t2\nbroken\na-y\t1\n\nb-x\tNaN\n",
        "run2Temp/part-r-00000": "a-x\t3\n  c-z 4\n-q\t1\nd-\t2\n",
    }
    for i, (rel, text) in enumerate(runs.items()):
        path = os.path.join(src, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
        _wait(sj.count_file_stream(spark, src, table, quarantine, ckpt))
    got = {(r.word, r.doc): r.cnt for r in sj.current_totals(spark, table).collect()}
    assert got == {("a", "x"): 5, ("a", "y"): 1, ("c", "z"): 4, ("", "q"): 1}
    sj.compact_totals(spark, table)
    assert {(r.word, r.doc): r.cnt for r in sj.current_totals(spark, table).collect()} == got
    bad = sorted((r.path.rsplit("/", 2)[-2], r.line_no, r.problem) for r in sj.quarantined_lines(spark, quarantine).collect())
    assert bad == [("run1Temp", 1, "no_hyphen"), ("run1Temp", 4, "bad_count"), ("run2Temp", 3, "empty_doc")]


def test_compacting_every_batch_keeps_the_totals(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    for i in range(3):
        spark.createDataFrame([(i, "a", "x", i + 1), (i, f"w{i}", "y", 1)], COUNTS).write.parquet(
            os.path.join(src, f"p{i}")
        )
    stream = (
        spark.readStream.schema(COUNTS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", "1")
        .parquet(src)
    )
    _wait(sj.merge_count_stream(spark, stream, table, ckpt, compact_every=1))
    assert os.path.isdir(os.path.join(table, "_snapshots"))
    got = {(r.word, r.doc): r.cnt for r in sj.current_totals(spark, table).collect()}
    assert got == {("a", "x"): 6, ("w0", "y"): 1, ("w1", "y"): 1, ("w2", "y"): 1}


def test_compaction_covers_exactly_the_batches_it_names(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), sj.TOTALS)
    for b in range(3):
        log.write(spark.createDataFrame([("a", "x", b + 1)], "word string, doc string, cnt long"), b)
    rows = log.read(upto=1).collect()
    assert sorted(r.batch_id for r in rows) == [0, 1]
    assert sj.compact_totals(spark, str(tmp_path / "log")) == 2
    assert {(r.word, r.cnt) for r in sj.current_totals(spark, str(tmp_path / "log")).collect()} == {("a", 6)}


def test_daily_counts_hold_an_event_from_a_backlog(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    old = [r for r in FEED_ROWS if r == FEED_ROWS[0]]
    for _ in _stage_feed(spark, src, [FEED_ROWS[1:], old]):
        stream = spark.readStream.schema(FEED).option("recursiveFileLookup", "true").parquet(src)
        _wait(sj.daily_term_count_stream(spark, stream, table, ckpt))
    whole = {(str(r.day), r.word): (r.cnt, r.events) for r in sj.current_daily_counts(spark, table).collect()}
    assert whole[("2025-03-01", "apple")] == (2, 1)


def test_alerts_are_raised_once_for_repeated_and_late_versions(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    for _ in _stage_feed(spark, src, [FEED_ROWS[:4], FEED_ROWS[4:8], FEED_ROWS[8:]]):
        stream = spark.readStream.schema(FEED).option("recursiveFileLookup", "true").parquet(src)
        _wait(alerts.query_alert_stream(spark, stream, table, ckpt, queries=["FIG, pear", "pear!", "late", "42"]))
    got = sorted((r.query, r.revision_id) for r in alerts.raised_alerts(spark, table).collect())
    assert got == [("FIG, pear", 5), ("late", 8), ("pear!", 1), ("pear!", 3), ("pear!", 5)]
