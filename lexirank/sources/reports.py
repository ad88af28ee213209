"""The index report as text files.

Report format: for each word, a line holding only the word, then one line
``<doc,<TAB>cnt>`` per posting in rank order, with no blank lines between
words.  Written either globally ordered (the part files read in name order are
the whole report; a word's block may continue into the next part file) or as
``n`` shards, each sorted, with every word's block inside one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators.index import render_index
from lexirank.sources.countfiles import check_doc_names
from lexirank.sources.textlines import numbered_lines


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def require_new_paths(spark: SparkSession, paths: Sequence[str | None]) -> None:
    """Fail before any work if an output path is missing or already exists."""
    for p in paths:
        if p is not None and not p:
            raise ValueError("an output path must not be empty")
        if p and path_exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")


def report_lines(ranked: DataFrame) -> DataFrame:
    """``(word, pos, line)`` report rows, failing on document names text cannot hold."""
    return render_index(check_doc_names(ranked.select("word", "doc", "cnt", "pos")))


def write_index(ranked: DataFrame, output: str, shards: int | None = None, in_order: bool = False) -> DataFrame:
    """Write the report of a ranked index as text and return its rows with a shard column.

    ``shards=None``: one globally ordered report (range-partitioned on
    (word, pos), so no task sorts everything).  ``in_order``: the rows already
    ascend by (word, pos) from the first partition to the last, as a ranking
    leaves them, so they are written as they come.  ``shards=n``: ``n`` shard files;
    the shard of a word is ``pmod(hash(word), n)``, which is exactly Spark's
    hash partitioning, so each word's block lies in one file, sorted by
    (word, pos).  An existing output path is an error.
    """
    report = report_lines(ranked)
    if shards is None:
        ordered = report if in_order else report.orderBy("word", "pos")
        ordered.select("line").write.mode("errorifexists").text(output)
        return report.withColumn("shard", F.lit(0))
    n = int(shards)
    if n < 1:
        raise ValueError("shards must be at least 1")
    (
        report.repartition(n, "word")
        .sortWithinPartitions("word", "pos")
        .select("line")
        .write.mode("errorifexists")
        .text(output)
    )
    return report.withColumn("shard", F.pmod(F.hash("word"), F.lit(n)).cast("int"))


def read_written_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines of a written output folder read back in part-file order.

    Columns: ``file`` (part file name), ``line_no`` (0-based over all files in
    name order) and ``line``.
    """
    lines = numbered_lines(spark, [output], global_order=True)
    return lines.select(
        F.substring_index("path", "/", -1).alias("file"),
        F.col("global_line_no").alias("line_no"),
        "line",
    )
