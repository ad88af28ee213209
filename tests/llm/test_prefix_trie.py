"""The trie of conversations against building it by hand, and sums along lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lexirank.llm.list_rank import sums_to_end
from lexirank.llm.prefix_trie import digest_ends, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def by_hand(rows, further=()):
    talks = {c: [] for c in further}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in talks.items()}
    members: dict = {}
    for c, t in talks.items():
        for depth in range(len(t) + 1):
            members.setdefault(t[:depth], []).append(c)
    children: dict = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    out = {}
    for p in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children.get(p, [])]
        ends = ",".join(str(c) for c in sorted(members[p]) if talks[c] == p)
        saved = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        out[p] = (
            min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below),
            sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )
    return sorted(out.values(), key=str)


def found(turns, further=None, partitions=None):
    nodes, ends = prefix_trie(turns, further, partitions)
    return sorted(map(tuple, nodes.join(digest_ends(ends), ["conv_id", "depth"], "left").select(*nodes.columns, "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("partitions", [None, 7])
def test_trie_matches_building_it_by_hand(spark, partitions):
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many conversations begin alike.
    rows = []
    for c in rng.sample(range(500), 120):
        rows += [(c, rng.choice([i, i, None]), rng.choice("ua"), rng.choice(["hi", "é", "", None]), "clash") for i in range(rng.choice([1, 2, 5]))]
    rows += [(600 + i, t, "u", f"line {t}", None) for i in range(40) for t in range(6)]
    rows += [(700, t, "u", f"line {t}", None) for t in range(900)] + rows[:5] + [(None, 1, "u", "x", None)]
    rng.shuffle(rows)
    further = spark.createDataFrame([(3,), (1000,), (None,)], "conv_id long")
    assert found(spark.createDataFrame(rows, TURNS), further, partitions) == by_hand(rows, [3, 1000])


def test_no_conversations_and_one_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(4,)], "conv_id long")) == by_hand([], [4])


@pytest.mark.parametrize("partitions", [1, 9])
def test_sums_along_lists_in_any_order(spark, partitions):
    rng = random.Random(partitions)
    keys = [(p, s) for p in range(60) for s in range(5)]
    rng.shuffle(keys)
    lists, expected, rows = [keys[:200], keys[200:201], keys[201:]], {}, []
    for some in lists:
        total = 0
        for key, after in zip(some[::-1], [(None, None), *some[:0:-1]], strict=True):
            value = rng.randint(-9, 9)
            total += value
            expected[key] = (total, total + 0)
            rows.append((*key, *after, value, value))
    df = spark.createDataFrame(rows, "place long, step long, next_place long, next_step long, a long, b long")
    got = sums_to_end(df, ["a", "b"], partitions)
    assert {(r.place, r.step): (r.a, r.b) for r in got.collect()} == expected
    assert sums_to_end(df.where(F.lit(False)), ["a"], partitions).count() == 0
