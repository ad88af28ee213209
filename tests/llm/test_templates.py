"""Benchmark items found verbatim, re-parameterised, and not found in clean text.

All questions and documents are invented for the tests.
"""

from __future__ import annotations

from lexirank.llm.templates import contaminated_documents, drop_contaminated, template_words

QUESTION = "A shop sold 12 boxes to Maria for 30 kg of rice, and later Maria gave 12 of them back for free."
DOCS = "doc_id long, text string, item_id string"


def found(spark, texts, item=QUESTION):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    return {r.doc_id: r for r in contaminated_documents(docs, benchmark).collect()}


def test_words_are_typed(spark):
    df = spark.createDataFrame([("Then Ann ran 1,000.5 km, É2.",)], "t string")
    assert df.select(template_words(df.t)).first()[0] == ["then", "\x01ann", "ran", "1,000.5", "\x02km", "\x01é2"]


def test_verbatim_and_consistently_exchanged_items_are_found(spark):
    changed = QUESTION.replace("12", "40").replace("Maria", "Otto").replace("kg", "lbs")
    mixed = QUESTION.replace("12", "40", 1).replace("Maria", "Otto", 1)
    filler = "some other words that stand around it " * 50
    got = found(spark, [QUESTION, filler + changed + filler, mixed, filler, None, "", QUESTION.upper()[:20], QUESTION.lower()])
    assert set(got) >= {0, 1} and not set(got) & {2, 3, 4, 5, 6}
    assert not got[0].exchanged and got[1].exchanged
    assert got[0].share == 1 and got[0].item_id == 7


def test_repeated_occurrences_with_other_values_are_found(spark):
    other = QUESTION.replace("12", "15")
    assert set(found(spark, [f"{QUESTION} {other} {other}"])) == {0}


LONG = (
    "On a quiet morning the baker filled 14 trays with rolls while her two sons carried flour from the cellar, "
    "counted every sack twice, wrote the number on a slate and asked how many rolls each of the 7 shops near the "
    "river would get if none were left over at noon and the last tray went to the school on the hill."
)


def test_capitals_and_line_breaks_do_not_matter(spark):
    item = "Then Anna met Otto and Maria in Bonn, where Karl sold Emma 12 Boxes of Tea for 30 kg of Rice."
    changed = item.replace("12", "40").replace("Anna", "Lena").replace("Karl", "Hans")
    texts = [item.lower(), item.upper(), item.replace(" ", "\n"), item.replace(" ", "  "), changed.replace(" ", " \n"), item.lower().replace("12", "40")]
    got = found(spark, texts, item)
    assert {i: r.share for i, r in got.items()} == dict.fromkeys(range(len(texts)), 1)
    assert [got[i].exchanged for i in range(len(texts))] == [False] * 4 + [True] * 2
    assert set(found(spark, [item], item.lower())) == {0}


def test_passages_of_long_items_are_found(spark):
    words = LONG.split()
    filler = "other words stand around it "
    passages = [words[:25], words[20:45], words[-14:]]
    short = [words[:9], words[30:40]]
    # The first number changes only once it is repeated, after a long unchanged passage.
    item = f"{LONG} All 14 trays were sold by then."
    texts = [filler + " ".join(p) + " " + filler for p in passages + short] + [item.replace("All 14", "All 15")]
    assert set(found(spark, texts, item)) == {0, 1, 2, 5}


def test_clean_texts_with_common_phrases_and_numbers_are_not_found(spark):
    numbers = " ".join(map(str, range(100, 130)))
    item = f"{LONG} {numbers}"
    texts = ["On a quiet morning the baker filled 14 trays and went home.", " ".join(map(str, range(500, 530))), LONG[::-1]]
    assert not found(spark, texts, item)


def test_dropping_keeps_clean_rows_and_rows_without_id(spark):
    rows = [(1, QUESTION, "a"), (1, QUESTION, "a"), (2, "clean", "b"), (None, QUESTION, "c"), (3, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert sorted(map(str, (r.doc_id for r in drop_contaminated(docs, benchmark).collect()))) == ["2", "3", "None"]
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0
