"""Nearest neighbours against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from lexirank.llm import neighbours
from lexirank.llm.neighbours import nearest
from tests.helpers import data_dir

VECTORS = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]]
    return [(int(ids[i]), scores[i]) for i in order[:k]]


@pytest.mark.parametrize("block", [1 << 20, 1 << 15])
def test_recall_and_exact_scores_on_unrelated_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", block)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48)).astype("float32")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(9000)[:3000]
    df = spark.createDataFrame([(int(i), v.tolist(), "clash") for i, v in zip(ids, vectors, strict=True)], VECTORS)
    got: dict = {}
    for r in nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    wide, hits = vectors.astype(float), 0
    for q in np.flatnonzero(ids % 20 == 0):
        true = dict(exact(ids, wide, q, 20))
        found = got[ids[q]]
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(float(wide[q] @ wide[np.flatnonzero(ids == i)[0]]), abs=1e-12) for i, score in found)
        hits += len(true.keys() & dict(found).keys())
    assert hits / (20 * len(got)) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_recall_on_tables_of_every_size(spark, scale):
    df = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").where("embedding is not null")
    rows = [(r.vec_id, r.embedding) for r in df.collect() if all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    got: dict = {}
    for r in nearest(df, df.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    true = {ids[q]: {i for i, _ in exact(ids, vectors, q, 20)} for q in np.flatnonzero(ids % 20 == 0)}
    assert sum(len(got.get(q, set()) & t) for q, t in true.items()) >= 0.9 * sum(map(len, true.values()))


@pytest.mark.parametrize("n", [15, 40])
def test_small_tables_give_k_or_all(spark, n):
    vectors = np.random.default_rng(n).standard_normal((n, 64))
    df = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], VECTORS)
    got = {r.query_id: r["count"] for r in nearest(df, df).groupBy("query_id").count().collect()}
    assert got == dict.fromkeys(range(n), min(20, n - 1))


def test_queries_far_from_one_tight_cluster_find_k():
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(64) + 0.01 * rng.standard_normal((8000, 64))
    tables = neighbours.Tables(np.arange(8000), cluster, 20)
    asked, _, _ = tables.search(np.arange(8000, 8200), rng.standard_normal((200, 64)))
    assert np.bincount(asked - 8000, minlength=200).min() >= 20


def test_copies_give_the_smallest_ids(spark):
    rows = [(i, [0.6, 0.8, 0.0], None) for i in range(500)] + [(1000, [1.0, 0.0, 0.0], None)]
    df = spark.createDataFrame(rows + rows[:30], VECTORS)
    got = [r.vec_id for r in nearest(df, df.where("vec_id = 3")).orderBy("rank").collect()]
    assert got == [i for i in range(22) if i != 3][:20]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 0.0], [1.0]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(None, [1.0, 0.0], None), (20, [1.0, 0.0], None), (21, [0.0, 2.0], None)]
    df = spark.createDataFrame(rows, VECTORS)
    assert [tuple(r) for r in nearest(df, df.where("vec_id != 21")).collect()] == [(20, 1, 21, 0.0)]
    assert nearest(df.limit(0), df).count() == nearest(df, df.limit(0)).count() == 0
