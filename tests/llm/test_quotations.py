"""Threads rebuilt from quoted messages; all messages are invented for the tests."""

from __future__ import annotations

from lexirank.llm.quotations import link_quotations

MESSAGES = "conv_id long, turn long, text string, body string"


def quote(text):
    return "\n".join("> " + line for line in text.split("\n"))


def linked(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], MESSAGES)
    return {(r.conv_id, r.turn): r for r in link_quotations(df).collect()}


def test_nested_quotations_give_the_thread(spark):
    first = "Shall we meet at noon?\nBring the maps."
    second = f"On Monday, Ann wrote:\n{quote(first)}\n\nNoon is fine."
    third = f"{quote(second)}\nSo be it."
    aside = f"> shall WE meet,  at noon\nI can't come."
    rows = [(1, 0, first), (1, 1, second), (1, 2, third), (1, 3, aside), (1, 4, "A new subject."), (2, 5, quote(first))]
    got = linked(spark, rows)
    assert [(t, got[1, t].parent, got[1, t].root, got[1, t].depth) for t in range(5)] == [
        (0, None, 0, 0), (1, 0, 0, 1), (2, 1, 0, 2), (3, 0, 0, 1), (4, None, 4, 0)
    ]
    assert [got[1, t].position for t in range(5)] == [1, 2, 4, 3, 1]
    assert [got[1, t].body for t in range(5)] == [first, "Noon is fine.", "So be it.", "I can't come.", "A new subject."]
    # Another channel's message is no origin.
    assert (got[2, 5].parent, got[2, 5].quoted, got[2, 5].linked, got[2, 5].body) == (None, 2, 0, "")


def test_a_long_thread_keeps_its_depth(spark):
    rows = [(1, i, f"> line {i - 1}\nline {i}" if i else "line 0") for i in range(70)]
    got = linked(spark, rows)
    assert all(got[1, i].depth == i and got[1, i].root == 0 and got[1, i].position == i + 1 for i in range(70))


def test_nulls_repeats_and_an_empty_table(spark):
    rows = [(None, 1, "> a\nb"), (1, None, "a"), (1, 0, None), (1, 1, ""), (1, 2, "a"), (1, 3, "> a"), (1, 3, "> a")]
    df = spark.createDataFrame([(*r, None) for r in rows], MESSAGES)
    got = link_quotations(df).collect()
    assert len(got) == len(rows)
    assert [(r.parent, r.position) for r in got if r.turn == 3] == [(2, 2), (2, 2)]
    assert link_quotations(df.limit(0)).count() == 0
