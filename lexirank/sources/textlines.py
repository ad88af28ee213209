"""Text files as numbered lines, computed without reading any file in one task.

Spark's text source gives lines but no line numbers.  A file may be split into
several blocks read by different tasks; inside one task the lines of a block
arrive in order and ``monotonically_increasing_id`` numbers them consecutively.
So a line's number in its file is its position in its block plus the lines of
the file's earlier blocks.  Only one row per block (file, block start, first
id, line count) is aggregated, and joined back on (file, block).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexirank.operators.ranking import sum_before


def _decoded(col: Column) -> Column:
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def numbered_lines(
    spark: SparkSession,
    paths: Iterable[str],
    global_order: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(path, line_no, line)`` for every line of the text files under ``paths``.

    ``line_no`` is 0-based within the file.  Files with hidden base names are
    skipped.  With ``global_order`` a column ``global_line_no`` numbers the lines
    of all files read in path-name order (the order of part files).  ``keep``
    filters the lines (a DataFrame with a ``line`` column, and columns it may
    add) before they are joined to their block's offset, so only the kept lines
    take part in that join; block sizes still count every line.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    return number_lines(located_lines(raw), global_order=global_order, keep=keep)


def located_lines(raw: DataFrame) -> DataFrame:
    """``(path, block, line)`` from Spark's text source (batch or streaming), hidden files dropped."""
    name = F.col("_metadata.file_name")
    return raw.select(
        _decoded(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    ).filter(~(name.startswith("_") | name.startswith(".")))


def number_lines(
    located: DataFrame,
    global_order: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number ``(path, block, line)`` rows read straight from a text scan (see :func:`numbered_lines`).

    The rows must come from the scan itself (one task per block, in file
    order), which holds for a batch read and for one micro-batch of a stream.
    """
    lines = located.withColumn("rid", F.monotonically_increasing_id())

    blocks = lines.groupBy("path", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    if global_order:
        # Lines of all blocks before each one in name order, without one task sorting every block.
        blocks = sum_before(blocks, [F.col("path").asc(), F.col("block").asc()], "n", "all_before")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    kept = keep(lines) if keep else lines
    extra = [c for c in kept.columns if c not in lines.columns]
    # A task keeps only its few blocks in a hash table while the lines stream past; a merge join would sort all lines.
    numbered = kept.join(blocks.hint("shuffle_hash"), ["path", "block"])
    in_block = F.col("rid") - F.col("first_rid")
    line_no = (in_block + F.col("before")).cast("long")
    cols = [F.col("path"), line_no.alias("line_no"), F.col("line"), *[F.col(c) for c in extra]]
    if global_order:
        cols.append((in_block + F.col("all_before")).cast("long").alias("global_line_no"))
    return numbered.select(*cols)
