"""Row numbering and running aggregates that never put a whole group into one task.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` makes Spark hash-partition
on ``g``: every row of one group lands in one task.  For an inverted index the
group is a word, and the commonest words hold a posting for nearly every
document, so that one task would rank a large share of the whole index.

:func:`rank_within` computes the same numbers with a balanced plan:

1. ``repartitionByRange`` on the full ordering ``(g, order...)``.  Spark samples
   the keys, so a hot group is split over several consecutive partitions.
2. Each partition is sorted and numbered locally (a run counter per group) in
   one vectorised pass over a hash of the group.
3. Only the first group of a partition can continue from earlier partitions.
   A summary with one row per partition (first and last group and their row
   counts) gives that carry; it has at most as many rows as there are
   partitions, so it is broadcast with a known bound.

The summary and the numbered rows read the same range exchange (Spark reuses
it), so both see identical partitions.  When exchange reuse is switched off the
function falls back to the plain window, which is correct but not skew-proof.

:func:`number_rows` does the same for a single global ordering (a rank over the
whole vocabulary), using per-partition row counts as offsets;
:func:`sum_before` gives a running sum over a global ordering the same way, and
:func:`min_before_within` a running minimum within groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_PART = "__part"
_LOCAL = "__local_pos"


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    """Range partitions: as asked, else AQE's initial partition count, else the shuffle partitions.

    Adaptive execution cannot coalesce a range exchange with a fixed count,
    so the count a job would start from before coalescing is the right size.
    """
    if partitions:
        return int(partitions)
    conf = df.sparkSession.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial) if initial else int(conf.get("spark.sql.shuffle.partitions"))


def _range_keys(df: DataFrame, order: Sequence[Column], ordered: Sequence[str] = ()) -> list[Column]:
    """Range keys that reference every column, so no branch can prune the exchange's input.

    ``ordered`` names columns that ``order`` is known to refer to.
    """
    return list(order) + [F.col(c) for c in df.columns if c not in ordered]


def _reuse_enabled(df: DataFrame) -> bool:
    return ranks_in_order(df.sparkSession)


def ranks_in_order(spark: SparkSession) -> bool:
    """Whether :func:`rank_within` leaves all rows in order, from the first partition to the last.

    The balanced plan does; the plain window without exchange reuse does not.
    """
    return spark.conf.get("spark.sql.exchange.reuse", "true").lower() == "true"


@F.arrow_udf(LongType())
def _place_in_run(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number rows 1.. within each run of equal numbers, going on from one batch to the next."""
    last, length = None, 0
    for batch in groups:
        values = batch.to_numpy()
        rows = np.arange(len(values))
        starts = np.append(last is None or values[:1] != last, values[1:] != values[:-1])[: len(values)]
        start = np.maximum.accumulate(np.where(starts, rows, -length))
        places = rows - start + 1
        if len(values):
            last, length = values[-1], int(places[-1])
        yield pa.array(places)


def _carry_table(ranged: DataFrame, group: str) -> DataFrame:
    """Per partition: its first group and how many rows of it precede the partition."""
    per_group = (
        ranged.select(F.spark_partition_id().alias(_PART), F.col(group))
        .groupBy(_PART, group)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = per_group.groupBy(_PART).agg(
        F.min(F.struct(F.col(group).alias("g"), F.col("n").alias("n"))).alias("first"),
        F.max(F.struct(F.col(group).alias("g"), F.col("n").alias("n"))).alias("last"),
    )
    # Rows of a partition's last group in it and all earlier partitions.
    tail_run = F.sum("last.n").over(
        Window.partitionBy("last.g").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    )
    by_part = Window.orderBy(_PART)
    return (
        edges.withColumn("tail_run", tail_run)
        .withColumn("prev_last", F.lag("last.g").over(by_part))
        .withColumn("prev_run", F.lag("tail_run").over(by_part))
        .select(
            F.col(_PART),
            F.col("first.g").alias("__first_group"),
            F.when(F.col("prev_last") == F.col("first.g"), F.col("prev_run"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("__carry"),
        )
    )


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    pos_col: str = "pos",
    partitions: int | None = None,
    ordered: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos_col`` = row_number() within ``group`` by ``order``, skew-proof.

    ``group`` must be a non-null column.  ``order`` should make the order total
    (rows equal in all sort keys are interchangeable, and either may get either
    number).  Naming the columns of ``order`` in ``ordered`` spares the range
    exchange from sampling and comparing them twice.
    """
    full_order = [F.col(group).asc()] + list(order)
    if not _reuse_enabled(df):
        w = Window.partitionBy(group).orderBy(*order)
        return df.withColumn(pos_col, F.row_number().over(w).cast("long"))

    n = _range_partitions(df, partitions)
    ranged = df.repartitionByRange(n, *_range_keys(df, full_order, [group, *ordered]))
    carry = _carry_table(ranged, group)

    # Only a hash of the group goes through Python; neighbouring groups would have to share it to be mistaken for one.
    ordered = ranged.sortWithinPartitions(*full_order).withColumn(_PART, F.spark_partition_id())
    local = ordered.withColumn(_LOCAL, _place_in_run(F.xxhash64(group)))

    pos = F.col(_LOCAL) + F.when(F.col(group) == F.col("__first_group"), F.col("__carry")).otherwise(0)
    out_cols = list(df.columns)
    return (
        local.join(F.broadcast(carry), _PART, "left")
        .withColumn(pos_col, pos.cast("long"))
        .select(*out_cols, pos_col)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``col`` = row_number() over the global ``order`` without a one-task window."""
    if not _reuse_enabled(df):
        return df.withColumn(col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    n = _range_partitions(df, partitions)
    ranged = df.repartitionByRange(n, *_range_keys(df, order))
    sizes = (
        ranged.select(F.spark_partition_id().alias(_PART))
        .groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    local = F.col("__id") - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), _PART, "left")
        .withColumn(col, (F.col("__offset") + local + 1).cast("long"))
        .select(*df.columns, col)
    )


def min_before_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    value: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = min(``value``) over the rows before each row in its group.

    "Before" is by ``order``, which must be total within a group; the first row
    of a group gets null.  Same balanced plan as :func:`rank_within`: rows are
    range-partitioned on ``(group, order)``, the running minimum is computed per
    (partition, group), and a per-partition summary carries each group's
    minimum across the partitions it spans.
    """
    full_order = [F.col(group).asc()] + list(order)
    if not _reuse_enabled(df):
        w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.min(value).over(w))

    n = _range_partitions(df, partitions)
    tagged = df.repartitionByRange(n, *_range_keys(df, full_order)).withColumn(_PART, F.spark_partition_id())

    per_group = tagged.groupBy(_PART, group).agg(F.min(value).alias("m"))
    edges = per_group.groupBy(_PART).agg(
        F.min(F.struct(F.col(group).alias("g"), F.col("m").alias("m"))).alias("first"),
        F.max(F.struct(F.col(group).alias("g"), F.col("m").alias("m"))).alias("last"),
    )
    # Minimum of a partition's last group over it and all earlier partitions.
    tail_min = F.min("last.m").over(
        Window.partitionBy("last.g").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    )
    by_part = Window.orderBy(_PART)
    carry = (
        edges.withColumn("tail_min", tail_min)
        .withColumn("prev_last", F.lag("last.g").over(by_part))
        .withColumn("prev_min", F.lag("tail_min").over(by_part))
        .select(
            F.col(_PART),
            F.col("first.g").alias("__first_group"),
            F.when(F.col("prev_last") == F.col("first.g"), F.col("prev_min")).alias("__carry"),
        )
    )

    local = Window.partitionBy(_PART, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inherited = F.when(F.col(group) == F.col("__first_group"), F.col("__carry"))
    return (
        tagged.withColumn("__local", F.min(value).over(local))
        .join(F.broadcast(carry), _PART, "left")
        .withColumn(out_col, F.least(F.col("__local"), inherited))
        .select(*df.columns, out_col)
    )


def sum_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over all rows before each row in the global ``order``.

    ``order`` must be total.  Rows are range-partitioned on it; each partition
    sums its own earlier rows, and a table of partition totals (one row per
    partition, broadcast) adds everything in earlier partitions.
    """
    if not _reuse_enabled(df):
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long"))
    n = _range_partitions(df, partitions)
    tagged = df.repartitionByRange(n, *_range_keys(df, order)).withColumn(_PART, F.spark_partition_id())
    totals = tagged.groupBy(_PART).agg(F.sum(value).alias("__total"))
    earlier_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.coalesce(F.sum("__total").over(earlier_parts), F.lit(0)).alias("__offset"))
    earlier_rows = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("__local", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
        .join(F.broadcast(offsets), _PART, "left")
        .withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("long"))
        .select(*df.columns, out_col)
    )
