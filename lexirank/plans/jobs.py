"""End-to-end indexing jobs between folders of files.

* :func:`build_index`         text files -> (count files) -> ranked report
* :func:`count_files_job`     text files -> count files (the first stage alone)
* :func:`rank_counts_job`     count files -> ranked report (the second stage alone)
* :func:`merge_count_runs`    many runs' count files -> one summed count output
* :func:`incremental_index_update`  stored count files + new text -> new version

Every job checks its output paths before doing any work and fails if one
exists.  Each is one lazy plan per written output; nothing passes through the
driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import index as ix
from lexirank.operators.ranking import ranks_in_order
from lexirank.session import checkpoint_root
from lexirank.sources import countfiles as cf
from lexirank.sources.files import read_corpus, split_paths
from lexirank.sources.reports import read_written_lines, require_new_paths, write_index


def _require_inputs(paths: str | Iterable[str]) -> list[str]:
    plist = split_paths(paths) if paths else []
    if not plist:
        raise ValueError("usage: an input path is required")
    return plist


def build_index(
    spark: SparkSession,
    paths: str | Iterable[str],
    output: str,
    counts_path: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Index text files and write the ranked report to ``output``.

    ``counts_path``: also write the per-(word, file) counts there as count
    files.
    ``shards``: write ``n`` shard files instead of one ordered report.
    Returns the report rows ``(word, pos, line, shard)``.
    """
    plist = _require_inputs(paths)
    if not output:
        raise ValueError("usage: an output path is required")
    require_new_paths(spark, [output, counts_path])
    checkpoint_root(spark)
    # Counted once and saved under the checkpoint folder: both writes and the
    # returned report read the saved counts, and a lost executor never forces
    # the text to be read again.
    counts = ix.count_words(read_corpus(spark, plist)).checkpoint()
    if counts_path:
        cf.write_counts(counts, counts_path)
    return write_index(ix.rank_postings(counts), output, shards, in_order=ranks_in_order(spark))


def read_back_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count files as written: ``(word, doc, cnt, line)``."""
    lines = spark.read.text(output).select(F.col("value").alias("line"))
    return cf.parse_counts(lines).select("word", "doc", "cnt", "line")


def count_files_job(spark: SparkSession, paths: str | Iterable[str], output: str) -> DataFrame:
    """Count each word per file and write count files; returns them as read back."""
    plist = _require_inputs(paths)
    require_new_paths(spark, [output])
    cf.write_counts(ix.count_words(read_corpus(spark, plist)), output)
    return read_back_counts(spark, output)


def rank_counts_job(
    spark: SparkSession,
    paths: str | Iterable[str],
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank the postings of existing count files and write the report.

    Valid lines are postings as they are (nothing summed).  Malformed lines go
    to ``quarantine`` (Parquet with path, line_no, line, problem), or fail the
    job with ``strict``.
    """
    plist = _require_inputs(paths)
    require_new_paths(spark, [output, quarantine])
    counts = cf.read_counts(spark, plist, quarantine=quarantine, strict=strict)
    return write_index(ix.rank_postings(counts), output, in_order=ranks_in_order(spark))


def merge_count_runs(
    spark: SparkSession,
    paths: str | Iterable[str],
    output: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Sum the count files of many runs per (word, doc) into one count output."""
    plist = _require_inputs(paths)
    require_new_paths(spark, [output, quarantine])
    counts = cf.read_counts(spark, plist, quarantine=quarantine)
    cf.write_counts(ix.merge_counts(counts), output)
    return read_back_counts(spark, output)


def written_report(spark: SparkSession, output: str) -> DataFrame:
    """A written report read back: ``(file, line_no, line)`` in part-file order."""
    return read_written_lines(spark, output)


# Marker files committing the versions of a count-file store, numbered in order.
COMMIT_PREFIX = "_committed-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _commits(spark: SparkSession, store: str) -> list[str]:
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(root))
    return sorted(name for name in names if name.startswith(COMMIT_PREFIX))


def _marker_fields(spark: SparkSession, store: str, marker: str) -> list[str]:
    """The version a commit marker names and the update that made it; empty for an unfinished marker."""
    # Read through the file system: Spark's file sources skip names starting with "_".
    fs, path = _fs(spark, os.path.join(store, marker))
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return (reader.readLine() or "").split()
    finally:
        reader.close()


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest committed version of a count-file store, if any."""
    for marker in reversed(_commits(spark, store)):
        if fields := _marker_fields(spark, store, marker):
            return os.path.join(store, fields[0])
    return None


def _commit(spark: SparkSession, store: str, version: str, update_id: str, base: str | None) -> None:
    """Commit ``version``, made from ``base``, by adding the next numbered marker.

    The marker is written under another name and renamed, so it is never seen
    half-written.  If another update was committed since ``base`` was read, this
    one fails instead of undoing it.
    """
    fs, pending = _fs(spark, os.path.join(store, f"_pending-{uuid.uuid4().hex}"))
    out = fs.create(pending, False)
    out.write(bytearray(f"{version} {update_id}".encode()))
    out.close()
    commits = _commits(spark, store)
    seq = int(commits[-1][len(COMMIT_PREFIX):]) + 1 if commits else 1
    _, marker = _fs(spark, os.path.join(store, f"{COMMIT_PREFIX}{seq:08d}"))
    if current_version(spark, store) != base or fs.exists(marker) or not fs.rename(pending, marker):
        fs.delete(pending, False)
        raise RuntimeError("another update was committed meanwhile; run this one again")


def incremental_index_update(
    spark: SparkSession,
    store: str,
    new_corpus: DataFrame,
    initial: str | Iterable[str] | None = None,
    quarantine: str | None = None,
    update_id: str | None = None,
) -> DataFrame:
    """Add new text to an index stored as count files, without recounting old text.

    ``store`` holds versions of the merged counts (folders of count files) and
    numbered commit markers naming them.  The stored counts (the current
    version, or the count files ``initial`` when the store is new) are summed
    with the counts of ``new_corpus`` and written as a new version; only once
    that write has finished is a new commit marker added, so a failed run
    leaves the old version in place and a rerun gives the same result.
    ``update_id`` (a name without spaces) marks the update: if the store already
    holds it, as when a job is run again after its commit, nothing is added.
    Malformed stored lines go to ``quarantine`` (by default a folder in the
    store named for the new version).  Returns the merged ranked index
    ``(word, doc, cnt, pos)``.
    """
    update_id = update_id or uuid.uuid4().hex
    base = current_version(spark, store)
    if any(update_id in _marker_fields(spark, store, m)[1:] for m in _commits(spark, store)):
        return ix.rank_postings(read_back_counts(spark, base).select("word", "doc", "cnt"))
    sources = [base] if base else split_paths(initial or [])
    if not sources:
        raise ValueError("the store has no current version and no initial count files were given")
    version = f"v-{uuid.uuid4().hex}"
    quarantine = quarantine or os.path.join(store, f"_quarantine-{version}")
    require_new_paths(spark, [quarantine])
    stored = cf.read_counts(spark, sources, quarantine=quarantine)
    merged = ix.merge_counts(stored, ix.count_words(new_corpus))
    target = os.path.join(store, version)
    cf.write_counts(merged, target)
    _commit(spark, store, version, update_id, base)
    return ix.rank_postings(read_back_counts(spark, target).select("word", "doc", "cnt"))
