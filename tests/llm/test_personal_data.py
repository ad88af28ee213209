"""Pattern finds against plain regular expressions, and what the model adds.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from lexirank.llm.personal_data import (
    KINDS,
    Run,
    _free_runs,
    _gathered,
    decode,
    find_personal_data,
    fit_on_patterns,
    luhn,
    pattern_spans,
    personal_spans,
    redact_personal_data,
)


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    return [(k, *m.span(), True) for k, (p, good) in enumerate(PLAIN) for m in re.finditer(p, text) if good(m[0])]


def test_patterns_match_plain_expressions():
    rng = random.Random(6)
    parts = ["@", ".", "a", "b-c", "_", "%", " ", "-", "+", "1", "22", "255", "0256", "(", ")", "4539578763621486", "٣", "é", "x.yz"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.choice([4, 9, 20])))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for part in ["1", "1.", "a", "a@", "+1", "1 ", "(", "a.@"]:
        assert isinstance(pattern_spans(part * 200_000), list)


def card(rng):
    head = "".join(rng.choices("0123456789", k=15))
    return next(head + d for d in "0123456789" if luhn(head + d))


def made_up(n):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        four = lambda: f"{rng.randrange(10_000):04}"
        three = lambda: rng.randrange(200, 999)
        kinds = [f"+1 ({three()}) {three()}-{four()}", card(rng), ".".join(str(rng.randrange(256)) for _ in range(4)), f"in {rng.randrange(1900, 2030)}", f"{three()} of {four()}", f"{three()}{four()}{four()}{four()}{four()}"]
        rows.append((i, f"some words {rng.choice(kinds)} and more", "clash"))
    return rows


DOCS = "doc_id long, text string, personal string"


def test_probabilities_and_best_labelling_match_listing_all():
    rng = np.random.default_rng(2)
    text = "12 345 6789 01.234"
    run = Run(text, 0, len(text))
    weights = rng.normal(0, 0.7, (run.features.shape[1], 3))
    scores = run.features @ weights
    labellings = []
    for n in range(len(run.groups) + 1):
        for some in itertools.combinations(range(len(run.spans)), n):
            ordered = sorted(run.spans[s] for s in some)
            if all(a[1] <= b[0] for a, b in itertools.pairwise(ordered)):
                labellings += [list(zip(some, kinds, strict=True)) for kinds in itertools.product(range(3), repeat=n)]
    weight = np.array([sum(scores[s, k] for s, k in way) for way in labellings])
    chance = np.exp(weight) / np.exp(weight).sum()
    expected = np.zeros_like(scores)
    for way, p in zip(labellings, chance, strict=True):
        for s, k in way:
            expected[s, k] += p
    found, total = _gathered(run, weights)
    assert np.allclose(found, expected) and np.isclose(total, np.log(np.exp(weight).sum()))
    best = {(k + 1, run.groups[run.spans[s][0]][0], run.groups[run.spans[s][1] - 1][1]) for s, k in labellings[weight.argmax()]}
    assert set(decode(run, weights, text)) == best


def test_the_model_adds_other_spellings_and_leaves_other_numbers(spark):
    weights = fit_on_patterns(spark.createDataFrame(made_up(600), DOCS))
    texts = {
        "call 1 (743) 555-3824 now": [("phone", 5, 21)],
        "In 2024 we sold 1,500 of 300 items for 12.50": [],
        "hash 24be64439e3e49cf and 7 of 9": [],
    }
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(90, None, None), (91, "", None), (None, "a@b.cd", None)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal] for r in find_personal_data(spark.createDataFrame(rows, DOCS), weights).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert got[90] == got[91] == [] and got[None] == [("email", 0, 6)]


def test_rare_finds_among_many_other_numbers_are_learned_from(spark):
    clean = [(i, f"from {1000 + i} to {i * 7 + 20_000} in all", None) for i in range(6000)]
    docs = spark.createDataFrame(clean + [(9000, "call +1 (743) 555-3824 now", None)], DOCS)
    assert fit_on_patterns(docs) is not None
    assert fit_on_patterns(docs.where("doc_id < 9000")) is None


def test_numbers_beside_a_pattern_find_are_scored(spark):
    weights = fit_on_patterns(spark.createDataFrame(made_up(600), DOCS))
    for text, second in [("+1 743 555 3824 / 1 (743) 555-3825", "1 (743) 555-3825"), ("10.0.0.1 1 (743) 555-3824", "1 (743) 555-3824")]:
        spans = personal_spans(text, weights)
        assert ("phone", second) in [(KINDS[k], text[a:b]) for k, a, b, _ in spans] and len(spans) == 2
    text = "743 555 3825 / +1 743 555 3824 / 743 555 3826"
    assert [text[a:b] for a, b in _free_runs(text, pattern_spans(text))] == ["743 555 3825", "743 555 3826"]


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "a@b.cd or +1 (743) 555-3824.", "x"), (2, None, None), (3, "clean", None), (3, "clean", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = redact_personal_data(docs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "<EMAIL> or <PHONE>.", "x"), *rows[1:]], key=str)
    assert redact_personal_data(docs.limit(0)).count() == 0
    assert KINDS[0] == "email"
