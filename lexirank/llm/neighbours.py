"""Nearest neighbours by inner product, with cross-polytope hashing.

A random rotation, made of sign flips and Hadamard transforms, turns a unit
vector; the signed axis nearest to it is its bucket.  Close vectors often share
one.  Several rotations give several tables, and a query looks into the buckets
of its few nearest axes in each (multiprobe).  What it finds is scored exactly.
A query that finds too few goes on to further buckets, the nearest axes first.

Vectors are dealt into blocks of bounded size, and each block keeps its own
tables.  Queries stream past every block, and the best of all blocks are merged.  Copies of one vector share a place in the tables, so a vector that
fills a third of the rows crowds no bucket.

Vectors should be of about equal length, as embeddings are: buckets go by
direction alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.blocks import Search, best, search_blocks

#: Hash tables, and the fewest buckets that a query visits in each.
TABLES, PROBES = 16, 6
#: In a small block, where the k nearest are less near, a query visits more buckets: as many as hold so many vectors.
PROBED_ROWS = 64
#: Numbers in a block of vectors, about.
BLOCK_VALUES = 1 << 19
#: Queries whose scores are held at once.
_ASKED_TOGETHER = 512
_SEED = 11


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and Hadamard transforms, after padding to a power of two."""
    turned = np.zeros((signs.shape[1], len(vectors)), np.float32)
    turned[: vectors.shape[1]] = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).T
    for flips in signs:
        turned *= flips[:, None]
        half = 1
        while half < len(turned):
            pairs = turned.reshape(-1, 2, half, len(vectors))
            upper = pairs[:, 0] - pairs[:, 1]
            pairs[:, 0] += pairs[:, 1]
            pairs[:, 1] = upper
            half *= 2
    return turned.T


class Tables:
    """The distinct vectors of one block, and the buckets that hold them in each table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, tables: int = TABLES):
        vectors = np.ascontiguousarray(vectors)
        whole = vectors.view(f"V{vectors[:1].nbytes}").ravel()
        _, first, copy_of = np.unique(whole, return_index=True, return_inverse=True)
        self.k, self.vectors = k, vectors[first]
        # The smallest ids of each vector's copies: k, and one for a query itself.
        pairs = np.unique(np.stack([copy_of, ids], axis=1), axis=0)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))
        self.copies = np.minimum(np.diff(starts), k + 1)
        self.starts, self.ids = starts[:-1], pairs[:, 1]

        self.width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
        self.probes = min(2 * self.width, max(PROBES, 2 * self.width * PROBED_ROWS // len(first)))
        rng = np.random.default_rng(_SEED)
        self.tables = []
        for _ in range(tables):
            signs = rng.choice(np.float32([-1, 1]), (3, self.width))
            turned = _rotated(self.vectors, signs)
            axis = np.abs(turned).argmax(axis=1)
            bucket = axis + self.width * (turned[np.arange(len(turned)), axis] < 0)
            rows = np.argsort(bucket, kind="stable")
            self.tables.append((signs, rows, np.searchsorted(bucket[rows], np.arange(2 * self.width + 1))))

    def _candidates(self, queries: np.ndarray) -> np.ndarray:
        """Scores of the vectors in the buckets nearest to each query; minus infinity for all others."""
        scores = np.full((len(queries), len(self.vectors)), -np.inf)

        def visit(bucket: int, asking: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> None:
            some = rows[ends[bucket] : ends[bucket + 1]]
            if len(some) and len(asking):
                scores[asking[:, None], some] = queries[asking] @ self.vectors[some].T

        for signs, rows, ends in self.tables:
            turned = _rotated(queries, signs)
            near = np.argpartition(-np.hstack([turned, -turned]), self.probes - 1, axis=1)[:, : self.probes]
            asking = np.repeat(np.arange(len(queries)), self.probes)[np.argsort(near, axis=None, kind="stable")]
            cuts = np.searchsorted(np.sort(near, axis=None), np.arange(2 * self.width + 1))
            for bucket in np.flatnonzero(np.diff(cuts)):
                visit(bucket, asking[cuts[bucket] : cuts[bucket + 1]], rows, ends)
        # The buckets of any one table hold all vectors: queries with too few go on to the next nearest.
        wanted = min(self.k + 1, len(self.vectors))
        for q in np.flatnonzero((scores > -np.inf).sum(axis=1) < wanted):
            for bucket in np.argsort(-np.append(turned[q], -turned[q]), kind="stable"):
                visit(bucket, np.array([q]), rows, ends)
                if (scores[q] > -np.inf).sum() >= wanted:
                    break
        return scores

    def search(self, names: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of each query's best finds, at least ``k`` where there are so many."""
        scores = self._candidates(queries)
        # A few more than k, as the fast product may differ in the last digit.
        size = min(self.k + 4, scores.shape[1])
        places = np.argpartition(-scores, size - 1, axis=1)[:, :size]
        found = np.take_along_axis(scores, places, axis=1) > -np.inf
        asked, places = np.nonzero(found)[0], places[found]
        exact = (self.vectors[places] * queries[asked]).sum(axis=1)
        copies = self.copies[places]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = self.ids[np.repeat(self.starts[places], copies) + within]
        asked, exact = names[np.repeat(asked, copies)], np.repeat(exact, copies)
        other = ids != asked
        return asked[other], ids[other], exact[other]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query, from rank 1.

    Both inputs have the same id and vector columns.  ``score`` is the inner
    product in double precision; ties go to the smaller id.  A query never finds
    its own id.  Null or zero vectors, and those with null or non-finite numbers,
    take no part, and only vectors of a query's own size are found.  Rows that
    share an id count as one, with the best score.
    """

    def taken(df: DataFrame) -> DataFrame:
        some = df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
        return some.where(_usable(F.col("vector")) & F.col("id").isNotNull())

    def by_size(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids and vectors of each size."""
        sizes = np.diff(rows["vector"].combine_chunks().offsets.to_numpy())
        for size in np.unique(sizes):
            some = rows.filter(pa.array(sizes == size))
            yield int(size), some["id"].to_numpy(), some["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)

    def index(rows: pa.Table) -> Search:
        tables = {size: Tables(ids, some, k) for size, ids, some in by_size(rows)}

        def search(asked: pa.Table) -> pa.Table:
            found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
            for size, names, points in by_size(asked):
                for a in range(0, len(names) if size in tables else 0, _ASKED_TOGETHER):
                    found.append(tables[size].search(names[a : a + _ASKED_TOGETHER], points[a : a + _ASKED_TOGETHER]))
            return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

        return search

    rows = taken(vectors)
    size = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    return best(search_blocks(rows, taken(queries), max(256, BLOCK_VALUES // size), index, "double"), k)
