"""Streaming index jobs: Structured Streaming queries that keep tables current.

Every job returns a started :class:`~pyspark.sql.streaming.StreamingQuery`.
Progress (source offsets and operator state) lives in ``checkpoint``, so a
stopped query restarts where it left off: each file or row is counted once.
Results go to a :class:`~lexirank.streaming.batchlog.BatchLog`, written once
per micro-batch; each job has a reader that gives the table as it stands.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
what is available now and stops, as in a scheduled job.  Use e.g.
``{"processingTime": "1 minute"}`` for a long-running query.  With
``compact_every=n`` a job snapshots its table after every ``n``-th micro-batch,
so readers never go through more than about ``n`` batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, DateType

from lexirank.functions.text import word_tallies, words
from lexirank.operators.index import count_words, rank_postings
from lexirank.sources import countfiles as cf
from lexirank.sources.files import corpus_lines
from lexirank.sources.textlines import located_lines, number_lines
from lexirank.streaming.batchlog import BatchLog, latest_rows

TOTALS = StructType([StructField("word", StringType()), StructField("doc", StringType()), StructField("cnt", LongType())])
QUARANTINE = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("problem", StringType()),
    ]
)
DOC_POSTINGS = StructType(
    [
        StructField("doc", StringType()),
        StructField("revision", LongType()),
        StructField("word", StringType()),
        StructField("cnt", LongType()),
    ]
)
DAILY = StructType(
    [
        StructField("day", DateType()),
        StructField("word", StringType()),
        StructField("cnt", LongType()),
        StructField("events", LongType()),
    ]
)


def _start(stream: DataFrame, name: str, checkpoint: str, sink, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(sink)
        .start()
    )


def _compacting(sink, compact, every: int | None):
    """``sink``, followed by ``compact()`` after every ``every``-th micro-batch."""
    if not every:
        return sink

    def run(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if (batch_id + 1) % every == 0:
            compact()

    return run


def _batch_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word", "doc").agg(F.sum("cnt").cast("long").alias("cnt"))


def _add_sums(spark: SparkSession, counts: DataFrame, table: str, checkpoint: str, trigger, name: str, compact_every=None):
    """Write each micro-batch's sums of ``cnt`` per (word, doc); no operator state is kept."""
    log = BatchLog(spark, table, TOTALS)
    sink = _compacting(
        lambda batch, batch_id: log.write(_batch_sums(batch), batch_id), lambda: compact_totals(spark, table), compact_every
    )
    return _start(counts, name, checkpoint, sink, trigger, "append")


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(word, doc, cnt)`` of a table of per-batch sums: every batch's sums added up."""
    return _batch_sums(BatchLog(spark, table, TOTALS).read())


def compact_totals(spark: SparkSession, table: str) -> int | None:
    """Snapshot a table of per-batch sums as one row per key (safe while its query runs)."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word", "doc").agg(
            F.sum("cnt").cast("long").alias("cnt"), F.max("batch_id").alias("batch_id")
        )

    return BatchLog(spark, table, TOTALS).compact(fold)


def merge_count_stream(
    spark: SparkSession,
    counts: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Fold a stream of count rows ``(word, doc, cnt)`` into a totals table."""
    rows = counts.select("word", "doc", "cnt")
    return _add_sums(spark, rows, table, checkpoint, trigger, "merge_counts", compact_every)


def count_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Sum the count files landing under ``folder`` into a totals table.

    One query takes each file in one micro-batch, which writes the sums of its
    own valid lines per (word, doc) to ``table`` and its malformed lines, with
    their file and line number, to ``quarantine``; no operator state is kept.
    Read the totals with :func:`current_totals`.
    """
    totals_log = BatchLog(spark, table, TOTALS)
    bad_log = BatchLog(spark, quarantine, QUARANTINE)
    located = located_lines(spark.readStream.option("recursiveFileLookup", "true").text(folder))

    def malformed(lines: DataFrame) -> DataFrame:
        return cf.malformed_lines(cf.parse_counts(lines)).select(*lines.columns, "problem")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch, so it is kept meanwhile.  A file arrives whole
        # in one micro-batch, so its lines are numbered here.
        batch = batch.persist()
        bad = number_lines(batch, keep=malformed)
        bad_log.write(bad.select("path", "line_no", "line", "problem"), batch_id)
        valid = cf.parse_counts(batch).filter(F.col("problem").isNull())
        totals_log.write(_batch_sums(valid), batch_id)
        batch.unpersist()

    sink = _compacting(apply, lambda: compact_totals(spark, table), compact_every)
    return _start(located, "count_files", checkpoint, sink, trigger, "append")


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return BatchLog(spark, quarantine, QUARANTINE).read().drop("batch_id")


def index_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    compact_every: int | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Count every new text file under ``folder`` once, keeping per-(word, file) totals current.

    A micro-batch takes all new files, or at most ``max_files`` of them, or files of
    at most ``max_bytes`` in all.  Many small files need the limit in bytes: each
    micro-batch has a fixed cost, however little it reads.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    lines = corpus_lines(reader.text(folder))
    # One row per word occurrence, folded inside each task before the shuffle.
    counts = lines.select(F.explode(words("text")).alias("word"), "doc", F.lit(1).cast("long").alias("cnt"))
    return _add_sums(spark, counts, table, checkpoint, trigger, "index_files", compact_every)


def current_index(spark: SparkSession, table: str) -> DataFrame:
    """The ranked index ``(word, doc, cnt, pos)`` of a totals table."""
    return rank_postings(current_totals(spark, table))


def revision_index_stream(
    spark: SparkSession,
    revisions: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the postings of every document's current version from a change feed.

    Each micro-batch takes its highest-revision event per document and keeps
    those newer than the revision the table already holds for the document
    (repeated and late older events change nothing).  For each kept document
    it writes the postings of its text with one marker row (null word) carrying
    the revision; a delete writes only the marker, which hides the older
    postings.  The table is the only state, so no document text is held in the
    state store; :func:`compact_revision_index` keeps what a batch reads small.
    """
    log = BatchLog(spark, table, DOC_POSTINGS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_written(batch_id):
            return
        newest = batch.groupBy("doc").agg(F.max_by(F.struct("revision", "action", "text"), "revision").alias("v"))
        stored = (
            log.read()
            .filter(F.col("word").isNull() & (F.col("batch_id") < batch_id))
            .groupBy("doc")
            .agg(F.max("revision").alias("stored_revision"))
        )
        newer = (
            newest.select("doc", "v.revision", "v.action", "v.text")
            .join(stored, "doc", "left")
            .filter(F.col("stored_revision").isNull() | (F.col("revision") > F.col("stored_revision")))
        )
        live = newer.filter(F.col("action") == "upsert")
        postings = count_words(live.select("doc", "text")).join(live.select("doc", "revision"), "doc")
        markers = newer.select(
            "doc", "revision", F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("cnt")
        )
        log.write(postings.unionByName(markers), batch_id)

    events = revisions.select("doc", "revision", "action", "text")
    sink = _compacting(apply, lambda: compact_revision_index(spark, table), compact_every)
    return _start(events, "revision_index", checkpoint, sink, trigger, "append")


def _current_versions(rows: DataFrame) -> DataFrame:
    """Rows (postings and marker) of each document's newest batch."""
    newest = rows.filter(F.col("word").isNull()).groupBy("doc").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["doc", "batch_id"], "left_semi")


def current_revision_index(spark: SparkSession, table: str) -> DataFrame:
    """The ranked index ``(word, doc, cnt, pos)`` over current document versions."""
    rows = _current_versions(BatchLog(spark, table, DOC_POSTINGS).read())
    return rank_postings(rows.filter(F.col("word").isNotNull()).select("word", "doc", "cnt"))


def compact_revision_index(spark: SparkSession, table: str) -> int | None:
    """Snapshot a revision index table: only each document's newest version is kept."""
    return BatchLog(spark, table, DOC_POSTINGS).compact(_current_versions)


def daily_term_count_stream(
    spark: SparkSession,
    revisions: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Word counts of upserted text per UTC event day, late events in their own day.

    Repeated deliveries are dropped by ``revision_id``.  Every id seen stays in
    the state store, since a copy may arrive any time later.
    However late an event itself is, it still counts in its own day.  Each
    event's words are counted inside its row, so ``events`` is the number of
    events holding the word.
    """
    log = BatchLog(spark, table, DAILY)
    unique = revisions.dropDuplicates(["revision_id"])
    events = unique.filter(F.col("action") == "upsert")
    tallies = events.select(F.to_date(F.col("event_time")).alias("day"), F.inline(word_tallies("text")))
    daily = tallies.groupBy("day", "word").agg(
        F.sum("occurrences").cast("long").alias("cnt"), F.sum("holder").cast("long").alias("events")
    )
    sink = _compacting(log.write, lambda: compact_daily_counts(spark, table), compact_every)
    return _start(daily, "daily_term_counts", checkpoint, sink, trigger)


def current_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(BatchLog(spark, table, DAILY).read(), ["day", "word"], ["cnt", "events"])


def compact_daily_counts(spark: SparkSession, table: str) -> int | None:
    log = BatchLog(spark, table, DAILY)
    return log.compact(lambda rows: latest_rows(rows, ["day", "word"], ["cnt", "events"], keep_batch=True))
