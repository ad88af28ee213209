"""Properties of counting and ranking on random small corpora."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexirank.operators import index as ix
from lexirank.sources import countfiles as cf

# Letters, case, digits, punctuation, white space and non-ASCII letters, so
# that generated texts split into words in every way the rule allows.
ALPHABET = "abcxyzABCXYZ 09-'\t\r\n.,é漢İK"
WORD = re.compile(r"[a-z]+")

docs = st.sampled_from(["chap1", "chap2", "chap10", "omnibus", "Vol-1", "my file.txt"])
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60))
corpora = st.lists(st.tuples(docs, texts), min_size=1, max_size=25)

SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _python_counts(rows):
    counts = Counter()
    for doc, text in rows:
        for w in WORD.findall((text or "").lower()):
            counts[(w, doc)] += 1
    return counts


@SETTINGS
@given(corpus=corpora, parts=st.integers(min_value=1, max_value=5))
def test_counts_match_python_and_ignore_partitioning(spark, corpus, parts):
    df = spark.createDataFrame(corpus, "doc string, text string")
    expected = _python_counts(corpus)
    for frame in (df, df.repartition(parts)):
        got = {(r.word, r.doc): r.cnt for r in ix.count_words(frame).collect()}
        assert got == dict(expected)
    assert sum(expected.values()) == ix.tokenize(df).count()


@SETTINGS
@given(corpus=corpora, parts=st.integers(min_value=1, max_value=6))
def test_positions_number_each_word_from_one(spark, corpus, parts):
    counts = ix.count_words(spark.createDataFrame(corpus, "doc string, text string"))
    ranked = ix.rank_postings(counts, partitions=parts).collect()
    by_word = {}
    for r in ranked:
        by_word.setdefault(r.word, []).append((r.pos, -r.cnt, r.doc.encode("utf-8")))
    for postings in by_word.values():
        postings.sort()
        assert [p[0] for p in postings] == list(range(1, len(postings) + 1))
        assert [p[1:] for p in postings] == sorted(p[1:] for p in postings)


@SETTINGS
@given(corpus=corpora)
def test_count_files_round_trip(spark, tmp_path_factory, corpus):
    counts = ix.count_words(spark.createDataFrame(corpus, "doc string, text string"))
    out = str(tmp_path_factory.mktemp("counts") / "out")
    cf.write_counts(counts, out)
    back = cf.read_counts(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
