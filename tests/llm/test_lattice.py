"""Lattice probabilities against listing every segmentation, and what is learned with them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from lexirank.llm import lattice as lattice_module
from lexirank.llm.language import fit_languages, identify_languages, keep_known_languages
from lexirank.llm.lattice import Lattice, prior, read_vocabulary
from lexirank.llm.likelihood import score_texts
from lexirank.llm.words import WordValues, word_lists

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def segmentations(text):
    if not text:
        yield []
    for i in range(1, len(text) + 1):
        for rest in segmentations(text[i:]):
            yield [text[:i], *rest]


def test_probability_and_counts_match_listing_all_segmentations():
    rng = np.random.default_rng(1)
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"bab", b"aa", b" aba"]
    weights = np.log(rng.dirichlet(np.ones(len(pieces)), 2).T)
    place = {p: i for i, p in enumerate(pieces)}
    words, counts = [b"abab", b"b", b"aabbaab", b"ba"], np.array([2.0, 1.0, 3.0, 5.0])
    lattice = Lattice(pieces)
    expected, pieces_used = [], np.zeros(len(pieces))
    for word, n in zip(words, counts, strict=True):
        ways = [[place[p] for p in way] for way in segmentations(b" " + word) if all(p in place for p in way)]
        chance = np.array([np.exp(weights[way].sum(axis=0)) for way in ways])
        expected.append(np.log(chance.sum(axis=0)))
        for way, share in zip(ways, chance[:, 0] / chance[:, 0].sum(), strict=True):
            np.add.at(pieces_used, way, n * share)
    assert np.allclose(lattice.log_likelihood(words, weights), expected)
    assert np.allclose(lattice.expected_counts(words, counts, weights[:, 0]), pieces_used)


@pytest.mark.parametrize("stretch", [50, 8192])
def test_long_words_count_every_segmentation_and_piece(monkeypatch, stretch):
    monkeypatch.setattr(lattice_module, "STRETCH", stretch)
    pieces, scores = read_vocabulary(VOCABULARY)
    weights, numbers = prior(scores), {p: i for i, p in enumerate(pieces)}
    words = [b"https://example.org/" + b"some-path/" * 18, "日本語の長い文".encode() * 12, b"-" * 200, b"ab" * 20]
    assert max(map(len, pieces)) > 16
    expected, used = [], np.zeros(len(pieces))
    for word in words:
        text = b" " + word
        ways = [(a, b, numbers[text[a:b]]) for b in range(len(text) + 1) for a in range(b) if text[a:b] in numbers]
        alpha, beta = [0.0] + [-np.inf] * len(text), [-np.inf] * len(text) + [0.0]
        for a, b, i in ways:
            alpha[b] = np.logaddexp(alpha[b], alpha[a] + weights[i])
        for a, b, i in reversed(ways):
            beta[a] = np.logaddexp(beta[a], beta[b] + weights[i])
        for a, b, i in ways:
            used[i] += 3 * np.exp(alpha[a] + weights[i] + beta[b] - alpha[-1])
        expected.append(alpha[-1])
    lattice = Lattice(pieces)
    assert np.allclose(lattice.log_likelihood(words, weights[:, None])[:, 0], expected)
    assert np.allclose(lattice.expected_counts(words, np.full(len(words), 3.0), weights), used)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"])
def test_every_byte_string_has_a_probability(name):
    pieces, scores = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words = [b"", b"\x00\xff", "Ünïcode\U0001f600".encode(), b"x" * 150, bytes(range(33, 256)) * 20]
    found = Lattice(pieces).log_likelihood(words, np.full((len(pieces), 1), -math.log(len(pieces))))
    assert np.isfinite(found).all() and len(scores) == len(pieces)


def test_words_of_blocks_are_the_words_of_the_text():
    rng = random.Random(1)
    text = "".join(rng.choices("aB \n\t\x0b\x1cé", k=5000)).encode()
    assert [w for some in word_lists(text, 7) for w in some] == text.lower().split()
    assert list(word_lists(None)) == list(word_lists(b" \n")) == []
    values = WordValues(lambda words: np.array([[len(w)] for w in words], float), limit=3)
    for _ in range(3):
        some = rng.choices([b"a", b"bb", b"ccc", b"dddd", b"eeeee"], k=4)
        assert values.of(some)[:, 0].tolist() == [len(w) for w in some]


def labelled_rows(n):
    """Made-up texts in two invented languages."""
    rng = random.Random(n)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ä", "kei"]}
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(sounds))
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12)), lang, 0.5))
    return rows


DOCS = "doc_id long, text string, lang string, score double"


def test_languages_are_told_apart_on_held_out_texts(spark):
    languages = fit_languages(spark.createDataFrame(labelled_rows(200), DOCS), VOCABULARY)
    rows = labelled_rows(101)
    odd = [(1000, None, "aa", None), (1001, "", None, None), (1002, "12 :-) 3", "bb", None), (None, "Ä" * 100_000, None, None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows + odd, DOCS), languages, VOCABULARY).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[None].lang_pred in ("aa", "bb")


def test_unlabelled_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    assert keep_known_languages(docs, VOCABULARY).count() == 0
    assert keep_known_languages(docs.limit(0), VOCABULARY).count() == 0
    kept = keep_known_languages(spark.createDataFrame(labelled_rows(20), DOCS), VOCABULARY)
    assert kept.columns == docs.columns and kept.count() == 20


def plain_scores(rows):
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text, _ in rows}
    seen = Counter(t for i, _, learned in rows if learned for t in tokens[i])
    n, v = sum(seen.values()), len(seen)
    return {
        i: (len(t), sum(seen[x] > 0 for x in t), n, sum(math.log10((seen[x] + 0.1) / (n + 0.1 * (v + 1))) for x in t))
        for i, t in tokens.items()
    }


@pytest.mark.parametrize("frequent", [0, 5, 200_000])
def test_word_scores_match_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr("lexirank.llm.likelihood.FREQUENT_WORDS", frequent)
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["Ab", "c", "dé", "x\ty", "zz" * 40, "q"], k=rng.choice([0, 1, 30]))), i % 4 > 0) for i in range(60)]
    rows += [(100, None, True), (101, "never seen", False), (102, "w" * 100_000, False)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, learned boolean, word int")
    got = {r.doc_id: r for r in score_texts(docs, VOCABULARY).collect()}
    for i, (n, known, train, base) in plain_scores(rows).items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, train)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[102].score < got[101].score < got[100].score


def test_repeated_rows_nothing_learned_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "a", False)], "doc_id long, text string, learned boolean")
    got = score_texts(docs, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens) for r in got) == [("1", 3, 0, 0), ("1", 3, 0, 0), ("None", 2, 0, 0)]
    assert score_texts(docs.limit(0), VOCABULARY).count() == 0
