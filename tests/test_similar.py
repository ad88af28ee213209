"""Similar documents against comparing every pair."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from lexirank.plans import tables
from tests.helpers import data_dir


def every_pair(counts):
    """``{doc: {other: similarity}}`` from ``{doc: {word: cnt}}``."""
    holding = Counter(w for words in counts.values() for w in words)
    vectors = {d: {w: n * math.log(len(counts) / holding[w]) for w, n in words.items()} for d, words in counts.items()}
    length = {d: math.sqrt(sum(x * x for x in v.values())) for d, v in vectors.items()}
    found = {}
    for d, v in vectors.items():
        sums = {e: sum(x * u.get(w, 0) for w, x in v.items()) for e, u in vectors.items() if e != d}
        found[d] = {e: s / (length[d] * length[e]) for e, s in sums.items() if s > 0}
    return found


def check(rows, expected, k):
    got = defaultdict(dict)
    for r in rows:
        got[r.doc][r.rank] = r
    assert got.keys() == {d for d, others in expected.items() if others}
    for doc, ranks in got.items():
        best = sorted(expected[doc].values(), reverse=True)[:k]
        assert sorted(ranks) == list(range(1, len(best) + 1))
        assert len({r.other_doc for r in ranks.values()}) == len(best)
        values = [ranks[i].similarity for i in sorted(ranks)]
        assert values == sorted(values, reverse=True)
        for r, most in zip((ranks[i] for i in sorted(ranks)), best, strict=True):
            assert r.similarity == pytest.approx(expected[doc][r.other_doc])
            assert r.similarity >= 0.9 * most - 1e-12


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_passages(spark, scale):
    folder = data_dir(scale)
    counts = defaultdict(Counter)
    for r in spark.read.parquet(f"{folder}/passages.parquet").select("doc", "text").collect():
        counts[r.doc].update(re.findall("[a-z]+", (r.text or "").lower()))
    expected = every_pair({d: c for d, c in counts.items() if c})
    check(tables.similar_documents(spark, folder).collect(), expected, 10)
