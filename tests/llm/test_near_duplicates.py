"""Near-duplicate groups against comparing every pair of fingerprints."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from lexirank.llm.components import components
from lexirank.llm.near_duplicates import (
    SEGMENTS,
    _links,
    codeword_indices,
    drop_near_duplicates,
    near_duplicate_groups,
)

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_segments_two_bits_apart_share_a_codeword_index():
    rng = np.random.default_rng(1)
    for _, width in SEGMENTS:
        a = rng.integers(0, 1 << width, 500)
        b = a ^ (1 << rng.integers(0, width, 500)) ^ (1 << rng.integers(0, width, 500))
        for x, y in zip(codeword_indices(a, width), codeword_indices(b, width), strict=True):
            assert set(x[x >= 0]) & set(y[y >= 0])


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["ab", "Cd", "éf", "gh", "İj", "kl", "m,", "no"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 400]))) for _ in range(120)]
    long = texts[-1].split() * 2
    texts += [" ".join(long[:i] + ["changed"] + long[i + 1 :]) for i in range(0, 60)]
    texts += [None, "", " \t\n", "x" * 100_000, " ", texts[0], texts[0].upper()]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(got) == len(rows)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_keys_lose_no_link(spark, max_bits):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre}
    for _ in range(300):
        near = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
            near ^= 1 << bit
        prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    mask = (1 << 64) - 1
    expected = plain_components(sorted(signed), lambda a, b: ((a ^ b) & mask).bit_count() <= max_bits)
    links = _links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits)
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert {n: got.get(n, n) for n in signed} == expected


def test_long_chain_is_one_component(spark):
    chain = spark.range(500).selectExpr("(id * 7) % 501 as a", "((id + 1) * 7) % 501 as b")
    assert {r.root for r in components(chain, "a", "b").collect()} == {0}


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = [(5, "a b c d", None), (5, "a b c d", None), (None, "a b c d", None), (9, "A B C D", None), (None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicate_groups(docs).collect()
    assert sorted(str(r.component_id) for r in got) == ["5", "5", "5", "5", "None"]
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["5", "None", "None"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
