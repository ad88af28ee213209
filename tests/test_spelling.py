"""Likely misspellings against measuring the distance of every two words, and pair statistics on huge counts."""

from __future__ import annotations

import math
import random

import pytest

from lexirank.operators.spelling import likely_misspellings


def apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def by_hand(totals, distance, ratio):
    out = []
    for word, cnt in totals.items():
        near = [(apart(word, o), -n, o) for o, n in totals.items() if n >= ratio * cnt and abs(len(o) - len(word)) <= distance]
        near = [x for x in near if x[0] <= min(distance, len(word) // 3)]
        if near:
            out.append((word, cnt, min(near)[2], min(near)[0], -min(near)[1]))
    return sorted(out)


@pytest.mark.parametrize("distance", [1, 2])
def test_short_and_long_words(spark, distance):
    rng = random.Random(distance)
    totals = {}
    for size in [1, 2, 3, 4, 6, 9, 18, 19, 20, 21, 22, 23, 40, 300]:
        for _ in range(6):
            word = "".join(rng.choices("ab" if size < 9 else "abcdefgh", k=size))
            totals[word] = rng.choice([500, 500, 900])
            for _ in range(5):  # made-up misspellings: letters changed, added or left out
                letters = list(word)
                for _ in range(rng.choice([1, 2, 3])):
                    i = rng.randrange(len(letters) + 1)
                    letters[i : i + rng.choice([0, 1])] = rng.choice(["", "a", "b"])
                totals.setdefault("".join(letters) or "a", rng.choice([1, 5, 6]))
    df = spark.createDataFrame(list(totals.items()), "word string, cnt long")
    expected = by_hand(totals, distance, 100)
    assert len(expected) > 50
    assert sorted(map(tuple, likely_misspellings(df, distance).collect())) == expected
    assert likely_misspellings(df.limit(0)).count() == 0
