"""What conversations share: a trie of their turns, measured along an Euler tour.

Conversations that begin alike share a path from the root of the trie.  A node is
known by its depth and a fingerprint of all turns up to it, and is named after the
smallest conversation that passes through it.

The tour enters and leaves every node once: from a node to its first child, from
a child to the next one, and back up from the last.  Sums from every arc to the
end of the tour then give the total of a whole subtree, however deep or wide it
is, as the difference between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm.list_rank import sums_to_end
from lexirank.llm.storage import stored
from lexirank.operators.ranking import min_before_within, rank_within

_PRINT = ["print_1", "print_2"]


def _prefixes(turns: DataFrame, partitions: int | None) -> DataFrame:
    """``(conv_id, depth, bytes)`` of every turn, with fingerprints of all turns up to it and of those before it."""
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = rank_within(turns, "conv_id", order, "depth", partitions)
    content = ["depth", "role", "text"]
    rows = stored(
        numbered.select(
            "conv_id",
            "depth",
            F.octet_length("text").cast("long").alias("bytes"),
            F.xxhash64(*content).alias("own_1"),
            F.xxhash64(F.lit("second"), *content).alias("own_2"),
            F.spark_partition_id().alias("part"),
        ),
        "turns",
    )
    # A conversation may lie in several parts; each part goes on from the ones before.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", "conv_id").agg(*(F.bit_xor(f"own_{i}").alias(f"own_{i}") for i in (1, 2)))
    carried = parts.select("part", "conv_id", *(F.bit_xor(f"own_{i}").over(earlier).alias(f"carried_{i}") for i in (1, 2)))
    # At most one conversation goes on in each part.
    carried = F.broadcast(carried.where("carried_1 is not null"))
    so_far = Window.partitionBy("part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prints = [F.bit_xor(f"own_{i}").over(so_far).alias(f"local_{i}") for i in (1, 2)]
    joined = rows.select("*", *prints).join(carried, ["part", "conv_id"], "left")
    whole = joined.withColumns({f"print_{i}": F.col(f"local_{i}").bitwiseXOR(F.coalesce(f"carried_{i}", F.lit(0))) for i in (1, 2)})
    before = [F.col(f"print_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"before_{i}") for i in (1, 2)]
    return whole.select("conv_id", "depth", "bytes", *_PRINT, *before)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered
    by ``turn`` (null first), then role and text; a null role or text is empty.
    ``conversations`` may name further ``conv_id``, without turns.  Rows without a
    ``conv_id`` take no part.

    Nodes: ``conv_id``, the smallest conversation that passes through, and
    ``depth``, which together name a node; ``parent_conv_id``, null for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, childless nodes in the subtree; and
    ``saved``, the bytes of turn text that the subtree spares by keeping each
    shared turn once.  Ends: ``conv_id``, ``node_conv_id`` and ``depth``.
    Without conversations there is no node.
    """
    empty = F.lit("")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.where("conv_id is not null")
    prefixes = stored(_prefixes(turns, partitions), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = ids.distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    smallest = root.select(F.col("conv_id").alias("parent_conv_id"))

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("bytes", "before_1", "before_2"))]
    nodes = stored(prefixes.groupBy("depth", *_PRINT).agg(*members), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(f"print_{i}").alias(f"before_{i}") for i in (1, 2)), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("own_saved")]
    first = nodes.where("depth = 1").join(F.broadcast(smallest)).select(columns)
    deeper = nodes.where("depth > 1").join(parents, ["depth", "before_1", "before_2"]).select(columns)
    family = F.concat_ws(":", "depth", "parent_conv_id").alias("family")
    below = stored(first.union(deeper).select("*", family), "nodes")
    # The least of the later siblings is the next one.
    below = min_before_within(below, "family", [F.desc("conv_id")], "conv_id", "next_sibling", partitions)
    top = root.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", F.lit(0).cast("long").alias("own_saved"))
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("first_child")
    )
    every = below.drop("family").unionByName(top, allowMissingColumns=True).join(children, ["depth", "conv_id"], "left")
    every = stored(every.fillna(0, "n_children"), "nodes")

    # Steps number the arcs of a conversation's nodes: even ones enter, odd ones leave.
    enter, leave = F.col("depth") * 2, F.col("depth") * 2 + 1
    has_child, has_sibling = F.col("first_child").isNotNull(), F.col("next_sibling").isNotNull()

    def arc(step, place_after, step_after, leaves, saved):
        names = ("step", "next_place", "next_step", "n_leaves", "saved")
        return F.struct(*(c.cast("long").alias(n) for c, n in zip((step, place_after, step_after, leaves, saved), names, strict=True)))

    nothing = F.lit(0)
    into = arc(enter, F.coalesce("first_child", "conv_id"), F.when(has_child, enter + 2).otherwise(leave), F.when(has_child, 0).otherwise(1), F.col("own_saved"))
    up = F.when(F.col("depth") > 0, leave - 2)
    out = arc(leave, F.coalesce("next_sibling", "parent_conv_id"), F.when(has_sibling, enter).otherwise(up), nothing, nothing)
    arcs = every.select(F.col("conv_id").alias("place"), F.inline(F.array(into, out)))
    to_end = sums_to_end(arcs, ["n_leaves", "saved"], partitions)
    inside = [F.sum(F.when(F.col("step") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("n_leaves", "saved")]
    totals = to_end.groupBy(F.col("place").alias("conv_id"), F.floor(F.col("step") / 2).alias("depth")).agg(*inside)
    trie = every.join(totals, ["conv_id", "depth"]).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *_PRINT)).alias("last")).select("conv_id", "last.*")
    ends = last.join(nodes.select("depth", *_PRINT, F.col("conv_id").alias("node_conv_id")), ["depth", *_PRINT])
    turnless = ids.join(prefixes.select("conv_id"), "conv_id", "left_anti").join(F.broadcast(smallest))
    return trie, ends.select("conv_id", "node_conv_id", "depth").union(turnless.select("conv_id", "parent_conv_id", F.lit(0).cast("long")))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: SHA-256 of the ids of the conversations that end at a node.

    The ids are in ascending order, in decimal, comma-joined.  They stream through
    the hash, so a node may end any number of conversations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done: list[tuple] = []
        passed = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)], names)
        names = ["conv_id", "depth", "ends_sha256"]
        for batch in batches:
            for conv, *of in zip(*(batch[c].to_pylist() for c in ("conv_id", "node_conv_id", "depth")), strict=True):
                if of == node:
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = of, hashlib.sha256(b"%d" % conv)
            if done:
                yield passed()
                done.clear()
        if node:
            done.append((*node, digest.hexdigest()))
            yield passed()

    node = ["node_conv_id", "depth"]
    return ends.repartition(*node).sortWithinPartitions(*node, "conv_id").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
