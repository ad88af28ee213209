"""Secret spans against a plain matcher, and what the ledger saves.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from lexirank.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX_RUN, RULES, Rule, find_secrets

DOCS = "doc_id long, text string, spans string"
KEYWORD = "(password|passwd|secret|token|api_?key)"
ANY_CASE = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in KEYWORD)
PLAIN = [
    ("assign", ANY_CASE + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def plain_spans(text):
    found = [
        (m.start(), i, kind, m.end())
        for i, (kind, pattern, group, least) in enumerate(PLAIN)
        for m in re.finditer(pattern, text or "")
        if len(m.group(group)) >= least
    ]
    return sorted(found)


def test_spans_match_a_plain_matcher(spark):
    rng = random.Random(4)
    parts = ["token", "Api_Key", "PASSWD", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0a1b2c3d", "é", "\U0001f600", "\n", "x", "ſecret"]
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 8, 40]))) for _ in range(500)]
    texts += [None, "", "a" * 100_000, "AKIA" * 30, "token=" * 20, "secret=token:abcdefg", "deadbeef" * 3]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found, _ = find_secrets(spark.createDataFrame(rows + rows[:50], DOCS), (ASSIGNED, ACCESS_KEY, HEX_RUN))
    got = found.collect()
    assert len(got) == len(rows) + 50
    for row in got:
        assert [tuple(s) for s in row.spans] == plain_spans(texts[row.path]), texts[row.path]


def test_only_unseen_blobs_and_rules_are_scanned(spark):
    old = spark.createDataFrame([(1, "token = abcdefgh"), (2, "token = abcdefgh"), (3, "nothing")], "doc_id long, text string")
    _, ledger = find_secrets(old)
    assert ledger.count() == 2 * len(RULES)
    # A ledger entry that no scan would give shows whether the pair was scanned again.
    marked = ledger.selectExpr("blob", "rule", "array(named_struct('start', 7, 'end', 9)) AS spans")
    new = spark.createDataFrame([(1, "token = abcdefgh"), (4, "AKIA" + "A" * 16)], "doc_id long, text string")
    changed = (Rule("assign", ASSIGNED.pattern, 2, 3, version=2), ACCESS_KEY)
    found, added = find_secrets(new, changed, marked)
    spans = {r.path: [tuple(s) for s in r.spans] for r in found.collect()}
    assert spans == {1: [(0, 0, "assign", 16), (7, 1, "access", 9)], 4: [(0, 1, "access", 20)]}
    # The changed rule for the old text, and both rules for the new one.
    assert added.count() == 1 + 2
    again, none = find_secrets(new, changed, marked.unionByName(added))
    assert none.count() == 0 and {r.path: [tuple(s) for s in r.spans] for r in again.collect()} == spans


def test_a_text_with_very_many_finds(spark):
    n = 200_000
    docs = spark.createDataFrame([(1, "token=abcdef " * n, None)], DOCS)
    found, _ = find_secrets(docs)
    row = found.selectExpr("size(spans) AS n", "spans[size(spans) - 1] AS last").first()
    assert (row.n, row["last"].start, row["last"].end) == (n, 13 * (n - 1), 13 * n - 1)


def test_null_paths_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "token = abcdefgh", None), (None, None, None)], DOCS)
    found, _ = find_secrets(docs)
    assert sorted(len(r.spans) for r in found.collect()) == [0, 1]
    assert find_secrets(docs.limit(0))[0].count() == 0
