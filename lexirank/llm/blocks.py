"""Every query against every row, with the rows dealt into blocks that fit in memory.

Each block's rows arrive sorted before the queries, so a task builds the block's
index once and then lets the queries stream past it, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Takes some queries and returns ``query_id``, ``vec_id`` and ``score`` of what they find.
Search = Callable[[pa.Table], pa.Table]


def search_blocks(rows: DataFrame, queries: DataFrame, per_block: int, index: Callable[[pa.Table], Search], score_type: str) -> DataFrame:
    """``(query_id, vec_id, score)`` that ``index(rows of a block)(some queries)`` finds in any block.

    ``rows`` and ``queries`` have the same columns, the first of them ``id``.
    Rows with one ``id`` share a block.
    """
    blocks = rows.count() // per_block + 1
    dealt = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"))
    asking = queries.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"))
    sent = dealt.unionByName(asking).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asks", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, search = -1, [], None
        for batch in batches:
            of, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(2 * of + asks, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(of)], strict=True):
                some = batch.slice(start, end - start)
                if not asks[start]:
                    if of[start] != block:
                        block, held, search = of[start], [], None
                    held.append(some)
                elif of[start] == block:  # an empty block finds nothing
                    if search is None:
                        search, held = index(pa.Table.from_batches(held).combine_chunks()), []
                    yield from search(pa.Table.from_batches([some])).to_batches()

    return sent.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")


def best(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query; ties go to the smaller id."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
