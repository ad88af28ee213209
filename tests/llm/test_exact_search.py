"""Exact top-k search against multiplying every pair."""

from __future__ import annotations

import math
import random

import pytest

from lexirank.llm import exact_search
from lexirank.llm.exact_search import top_k, whole_numbers
from lexirank.llm.queries import highest_products
from tests.helpers import data_dir

SPARSE = "id long, terms array<long>, weights array<long>, score string"


def by_hand(rows, queries, k):
    """``(query, rank, id, score)`` of rows given as ``(id, {term: weight})``."""
    out = []
    for q in {i for i, _ in queries}:
        scores: dict = {}
        for name, asked in queries:
            for i, row in rows if name == q else ():
                if i != q:
                    score = sum(w * row.get(t, 0) for t, w in asked.items())
                    score = max(1 - 2**63, min(2**63 - 1, score))
                    scores[i] = max(score, scores.get(i, score))
        ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(q, n, i, s) for n, (i, s) in enumerate(ranked, 1)]
    return sorted(out)


def as_table(spark, rows):
    return spark.createDataFrame([(i, list(r), list(r.values()), "clash") for i, r in rows], SPARSE)


@pytest.mark.parametrize("block", [40, 8192])
def test_sparse_rows_match_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block)
    rng = random.Random(block)
    some = lambda: {t: rng.randint(-5, 5) for t in rng.sample(range(12), rng.choice([0, 1, 4, 12]))}
    rows = [(rng.randrange(300), some()) for _ in range(250)] + [(400 + i, {3: 2, 5: 1}) for i in range(90)]
    asked = [r for r in rows if r[0] % 7 == 0] + [(9999, {3: 1})]
    got = top_k(as_table(spark, rows), as_table(spark, asked), k=9)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, asked, 9)


def test_large_weights_are_exact_and_end_at_a_long(spark):
    rows = [(1, {0: 2**40}), (2, {0: 2**40 + 1}), (3, {0: -(2**62), 1: 5}), (4, {}), (5, {0: 2**62})]
    for weight in (1, 2**20, 2**40):
        asked = [(9, {0: weight, 1: 1})]
        got = top_k(as_table(spark, rows), as_table(spark, asked), k=3)
        assert sorted(map(tuple, got.collect())) == by_hand(rows, asked, 3)


def test_nulls_and_empty_tables(spark):
    rows = [(1, [0], [1], None), (None, [0], [1], None), (2, None, [1], None), (3, [0], None, None), (4, [None], [1], None), (5, [0], [2], None)]
    df = spark.createDataFrame(rows, SPARSE)
    assert sorted(map(tuple, top_k(df, df).collect())) == [(1, 1, 5, 2), (5, 1, 1, 2)]
    assert top_k(df.limit(0), df).count() == top_k(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_vectors_in_whole_numbers(spark, scale):
    folder = data_dir(scale)
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, {i: math.floor(64 * x) for i, x in enumerate(r.embedding)}))
    got = sorted(map(tuple, highest_products(spark, folder).collect()))
    assert got and got == by_hand(rows, [r for r in rows if r[0] % 20 == 0], 20)


def test_vectors_that_are_no_numbers_are_left_out(spark):
    nan = float("nan")
    rows = [(1, [0.5, -0.1, 0.001]), (2, None), (3, [nan]), (4, [None, 1.0]), (5, []), (6, [0.0])]
    got = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64).collect()
    assert [(r.id, r.terms, r.weights) for r in got] == [(1, [0, 1], [32, -7]), (5, [], []), (6, [], [])]
