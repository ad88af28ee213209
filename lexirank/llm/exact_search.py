"""Exact top-k search over sparse integer rows, by term-at-a-time accumulation.

The rows are dealt into blocks, and each block keeps a posting list for every
term: which rows hold it, and with what weight.  A query takes one of its terms
after another and adds the weighted posting list to an array with a score for
every row of the block.  Partitioning that array gives the block's best rows, and
the best of all blocks are merged.  Nothing is skipped, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.blocks import Search, best, search_blocks

#: Rows that one array of scores covers.
BLOCK_ROWS = 8192
_MOST = 2**63 - 1


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row place, term and weight of every entry."""
    lengths = np.diff(rows["terms"].combine_chunks().offsets.to_numpy())
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy()
    return np.repeat(np.arange(rows.num_rows), lengths), flat("terms"), flat("weights")


class Postings:
    """The posting lists of one block, whose rows come sorted by id."""

    def __init__(self, rows: pa.Table, k: int):
        self.k, self.rows = k, rows.num_rows
        self.ids, self.first = np.unique(rows["id"].to_numpy(), return_index=True)
        places, terms, weights = _entries(rows)
        #: No score is larger than this many times a query's largest weight.
        self.largest = np.bincount(places, np.abs(weights.astype(float)), 1).max()
        kind = np.int32 if self.largest < 2**31 else np.int64
        order = np.argsort(terms, kind="stable")
        terms, starts = np.unique(terms[order], return_index=True)
        self.lists: dict[int, tuple[np.ndarray | slice, np.ndarray]] = {}
        for term, some in zip(terms.tolist(), np.split(order, starts[1:]), strict=False):
            values = weights[some].astype(kind)
            if 2 * len(some) > self.rows:  # adding a whole array is quicker than picking most of it
                whole = np.zeros(self.rows, kind)
                whole[places[some]] = values
                self.lists[term] = slice(None), whole
            else:
                self.lists[term] = places[some], values

    def _scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner product of a query with the row of every id, the best where an id has several."""
        bound = self.largest * np.abs(weights.astype(float)).max(initial=0)
        kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object
        scores = np.zeros(self.rows, kind)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term in self.lists:
                places, values = self.lists[term]
                scores[places] += weight * values.astype(kind, copy=False)
        scores = scores.clip(-_MOST, _MOST).astype(np.int64) if kind is object else scores
        return scores if len(self.ids) == self.rows else np.maximum.reduceat(scores, self.first)

    def search(self, queries: pa.Table) -> pa.Table:
        names, places, scores = queries["id"].to_numpy(), [], []
        owners, terms, weights = _entries(queries)
        ends = np.searchsorted(owners, np.arange(len(names) + 1))
        for name, start, end in zip(names, ends, ends[1:]):
            found = self._scores(terms[start:end], weights[start:end])
            others = np.flatnonzero(self.ids != name)
            found = found[others]
            if len(found) > self.k:
                keep = np.flatnonzero(found >= np.partition(found, -self.k)[-self.k])
                others, found = others[keep], found[keep]
            order = np.lexsort((others, -found))[: self.k]
            places.append(others[order])
            scores.append(found[order].astype(np.int64))
        names = np.repeat(names, [len(p) for p in places])
        return pa.table({"query_id": names, "vec_id": self.ids[np.concatenate(places)], "score": np.concatenate(scores)})


def top_k(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows with the highest inner product, from rank 1.

    Both inputs have ``id``, ``terms`` and ``weights``: an integer id, and two
    equally long arrays of integers; a row names no term twice, and terms it
    leaves out weigh 0.  Rows without terms score 0 and are found like others.
    Ties go to the smaller id.  A query never finds its own id.  Rows that share
    an id count as one, with the best score.  Rows with a null take no part.
    Scores outside the range of a long count as its end.
    """

    def taken(df: DataFrame) -> DataFrame:
        some = df.select(*(F.col(c).cast(t).alias(c) for c, t in (("id", "long"), ("terms", "array<long>"), ("weights", "array<long>"))))
        whole = F.forall("terms", lambda x: x.isNotNull()) & F.forall("weights", lambda x: x.isNotNull())
        return some.where(F.col("id").isNotNull() & whole)

    found = search_blocks(taken(rows), taken(queries), BLOCK_ROWS, lambda block: Postings(block, k).search, "long")
    return best(found, k)


def whole_numbers(vectors: DataFrame, scale: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(id, terms, weights)``: each vector's components times ``scale``, rounded down; zeros are left out.

    Null vectors, and those with null or non-finite numbers, are left out.
    """
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    numbered = F.transform(x, lambda v, i: F.struct(i.cast("long").alias("term"), F.floor(v * scale).alias("weight")))
    entries = F.filter(numbered, lambda e: e["weight"] != 0)
    some = vectors.where(finite).select(F.col(vec_id).cast("long").alias("id"), entries.alias("entries"))
    return some.select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
