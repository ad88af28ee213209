"""Word splitting, counting, ranking and report rendering on small hand-built rows."""

from __future__ import annotations

from lexirank.operators import index as ix
from tests.helpers import rows_of

# Made-up passages with odd rows: null, empty and whitespace-only text, digits,
# apostrophes, hyphens, accented and non-Latin letters, the Kelvin sign and a
# dotted capital I.
ODD = [
    ("chap2", "Don't stop-me now 42 times"),
    ("chap10", "don DON don"),
    ("chap2", None),
    ("chap3", ""),
    ("chap3", "   \t "),
    ("chap4", "café Über Привет 漢字"),
    ("chap5", "Kelvin İstanbul"),
]


def _corpus(spark):
    return spark.createDataFrame(ODD, "doc string, text string")


def test_tokenize_splits_on_everything_but_ascii_letters(spark):
    got = rows_of(ix.tokenize(_corpus(spark)))
    assert got[("chap2", "don")] == 1 and got[("chap2", "t")] == 1
    assert got[("chap2", "me")] == 1 and ("chap2", "42") not in got
    assert got[("chap4", "caf")] == 1 and got[("chap4", "ber")] == 1
    assert got[("chap5", "kelvin")] == 1
    assert got[("chap5", "i")] == 1 and got[("chap5", "stanbul")] == 1
    assert not any(doc == "chap3" for doc, _ in got)


def test_normalize_then_tokenize_gives_the_same_words(spark):
    corpus = _corpus(spark)
    assert rows_of(ix.tokenize(ix.normalize_text(corpus))) == rows_of(ix.tokenize(corpus))


def test_rank_orders_by_count_then_doc_as_string(spark):
    counts = spark.createDataFrame(
        [("a", "chap2", 3), ("a", "chap10", 3), ("a", "chap1", 5), ("b", "x", 1)], "word string, doc string, cnt long"
    )
    got = {(r.word, r.doc): r.pos for r in ix.rank_postings(counts).collect()}
    assert got == {("a", "chap1"): 1, ("a", "chap10"): 2, ("a", "chap2"): 3, ("b", "x"): 1}


def test_render_index_lines(spark):
    counts = spark.createDataFrame([("abode", "chap14", 2), ("abode", "chap2", 1)], "word string, doc string, cnt long")
    lines = sorted((r.pos, r.line) for r in ix.render_index(ix.rank_postings(counts)).collect())
    assert lines == [(0, "abode"), (1, "<chap14,\t2>"), (2, "<chap2,\t1>")]


def test_merging_split_counts_equals_counting_the_whole(spark):
    corpus = _corpus(spark)
    first = ix.count_words(corpus.filter("doc < 'chap3'"))
    rest = ix.count_words(corpus.filter("doc >= 'chap3' or doc is null"))
    assert rows_of(ix.merge_counts(first, rest)) == rows_of(ix.count_words(corpus))


def test_posting_lists_keep_rank_order(spark):
    counts = spark.createDataFrame([("a", "y", 1), ("a", "x", 1), ("a", "z", 4)], "word string, doc string, cnt long")
    (row,) = ix.posting_lists(counts).collect()
    assert [(p.doc, p.cnt) for p in row.postings] == [("z", 4), ("x", 1), ("y", 1)]


def test_words_are_counted_inside_each_line(spark):
    lines = _corpus(spark).selectExpr("doc AS path", "monotonically_increasing_id() AS byte_offset", "text")
    got = ix.positional_postings(lines)
    counted = {(r.word, r.path): r.cnt for r in got.collect()}
    assert counted == {(r.word, r.doc): r.cnt for r in ix.count_words(_corpus(spark)).collect()}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
