"""Sums along a linked list that is spread over many tasks.

Every task first follows the links that stay inside its own range of keys, all
at once, by doubling: each link learns what its successor knows, then what the
successor's successor knows.  What remains is a short list of the places where
the list moves from one range to another.  Doubling over that list, as joins,
completes the sums; its rounds grow with the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stored

def _follow(after: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every link, the sums up to the last one that can be reached, and the number of that one.

    ``after`` holds the number of each link's successor, or that of no link, ``len(after)``.
    """
    n = len(after)
    after, last = np.append(after, n), np.arange(n + 1)
    sums = np.concatenate([sums, np.zeros_like(sums[:1])])
    while (after[:-1] < n).any():
        last = np.where(after < n, last[after], last)
        sums = sums + sums[after]
        after = after[after]
    return sums[:-1], last[:-1]


def _follow_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of one task; each next key becomes the first one outside."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    n = table.num_rows
    ends = table["next_step"].is_null().to_numpy()
    place, step, next_place, next_step = (table[c].fill_null(-1).to_numpy() for c in table.column_names[:4])
    # One number for each key, so that successors can be looked up.
    _, places = np.unique(np.concatenate([place, next_place]), return_inverse=True)
    keys = places * (max(step.max(), next_step.max()) + 2) + np.concatenate([step, next_step]) + 1
    order = np.argsort(keys[:n])
    own = keys[:n][order]
    at = np.minimum(np.searchsorted(own, keys[n:]), n - 1)
    after = np.where((own[at] == keys[n:]) & ~ends, order[at], n)
    sums, last = _follow(after, np.stack([c.to_numpy() for c in table.columns[4:]], axis=1))
    columns = [pa.array(place), pa.array(step), pa.array(next_place[last], mask=ends[last]), pa.array(next_step[last], mask=ends[last])]
    yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums.T)], table.column_names)


def sums_to_end(links: DataFrame, values: list[str], partitions: int | None = None) -> DataFrame:
    """``(place, step, *values)``: each value summed from a link to the end of its list.

    ``links`` has a key ``(place, step)``, the next link's key ``(next_place,
    next_step)``, null at the end, and the integer columns ``values``; steps are
    not negative.  It may hold several lists.  Links whose keys are close together
    are followed without a join, so keys should run along the list where they can.
    """
    key, following = ["place", "step"], ["next_place", "next_step"]
    some = links.select(*(F.col(c).cast("long").alias(c) for c in key + following + values))
    ranged = some.repartitionByRange(partitions, *key) if partitions else some.repartitionByRange(*key)
    inside = stored(ranged.mapInArrow(_follow_inside, some.schema), "links")

    def with_next(table: DataFrame, known: DataFrame) -> DataFrame:
        """``table`` with what is ``known`` of each next link added."""
        renamed = known.select(F.col("place").alias("next_place"), F.col("step").alias("next_step"), *(F.col(c).alias(f"{c}_on") for c in following + values))
        added = (F.col(c) + F.coalesce(f"{c}_on", F.lit(0)) for c in values)
        joined = table.join(renamed, following, "left")
        return joined.select(*key, *(F.col(f"{c}_on").alias(c) for c in following), *(a.alias(c) for a, c in zip(added, values, strict=True)))

    entered = inside.select(*(F.col(n).alias(k) for n, k in zip(following, key, strict=True))).where("step is not null").distinct()
    known = stored(inside.join(entered, key, "left_semi"), "links")
    while known.where("next_step is not null").head(1):
        known = stored(with_next(known, known), "links")
    return with_next(inside, known).select(*key, *values)
