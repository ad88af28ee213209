"""Set phrases against counting every phrase of every text by hand."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lexirank.llm import phrases
from lexirank.llm.phrases import collocations
from lexirank.llm.queries import set_phrases
from tests.helpers import data_dir

DOCS = "doc_id long, lang string, text string, n long, phrase string"


def by_hand(texts, longest=3, least=10, share=50, top=2000):
    found = defaultdict(Counter)
    for lang, text in texts:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in candidates.items():
            inside = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            covered |= {s for s in inside if 100 * a >= share * f[s]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 5])
@pytest.mark.parametrize("block", [40, 2_000_000])
def test_phrases_match_counting_by_hand(spark, monkeypatch, longest, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "_SPLIT_BYTES", 30)
    rng = random.Random(longest)
    words = ["A", "b", "cé", "New", "york", "new", "x y", "d,", "e.", "\n", "\t", "!?", "Ü", "in spite of the", "f\x1cg"]
    rows = [(rng.choice(["aa", "bb", None, "und"]), " ".join(rng.choices(words, k=rng.choice([0, 3, 60])))) for _ in range(80)]
    rows += [("aa", None), (None, ""), ("aa", "a" * 5000), ("cc", "...")]
    docs = spark.createDataFrame([(i, *r, 5, "clash") for i, r in enumerate(rows)], DOCS)
    got = sorted(map(tuple, collocations(docs, longest, least=4, top=40).collect()))
    assert got and got == by_hand(rows, longest, least=4, top=40)


def test_counts_beyond_64_bits_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "aa", "so be it " * 40_000, 0, None)], DOCS)
    assert sorted(map(tuple, collocations(docs).collect())) == by_hand([("aa", "so be it " * 40_000)])
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_documents(spark, scale):
    folder = data_dir(scale)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(map(tuple, set_phrases(spark, folder).collect()))
    assert got and got == by_hand(rows)
