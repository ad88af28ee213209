"""Log probability of every document under a subword unigram model of the corpus.

The pieces and their scores come from an existing vocabulary.  The corpus adds
how often its words occur, from which the piece probabilities are re-estimated
once.  A document's probability is the product over its words of the sum over all
segmentations, and of one end mark.

A word's probability is computed once, however often the word occurs.  The most
frequent words, which make up most of any text, are sent to every task as a list
of fixed size; each document's other words are joined to the table of all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from lexirank.llm.lattice import Lattice, fit, prior, read_vocabulary
from lexirank.llm.storage import stored
from lexirank.llm.words import word_lists

#: Most words that every task holds in memory.
FREQUENT_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
_COUNTED_TOGETHER = 400_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, n)``: occurrences in learned texts, 0 for words seen only elsewhere."""

    def passed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text, learned in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            for words in word_lists(text.as_py()):
                counts.update(words if learned else dict.fromkeys(words, 0))
                if len(counts) > _COUNTED_TOGETHER:
                    yield passed(counts)
                    counts = Counter()
    if counts:
        yield passed(counts)


def _frequent_from(table: DataFrame) -> int:
    """The smallest count, in steps of an eighth of a doubling, that at most ``FREQUENT_WORDS`` words reach."""
    step = F.floor(F.log2("n") * 8).alias("step")
    least, words = 1 << 62, 0
    for row in table.where("n > 0").groupBy(step).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        words += row["words"]
        if words > FREQUENT_WORDS:
            break
        least = row["least"]
    return least


def score_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", learned: str = "learned") -> DataFrame:
    """Scores of every row of ``docs``, learning from those whose ``learned`` is true.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that learned texts hold), ``train_tokens`` (tokens of all
    learned texts), ``base_score`` (log10 probability under smoothed word counts)
    and ``score`` (log10 probability under the subword model).  Null texts count
    as empty; with nothing to learn from, the vocabulary's own scores decide.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col(learned), F.lit(False)).alias("learned"),
    )
    counts = rows.select("text", "learned").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    in_words, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = rows.where("learned").count()
    tokens, kinds = in_words + ends, distinct + (ends > 0)

    pieces, scores = read_vocabulary(vocabulary)
    models = fit(counts.where("n > 0").select(F.lit("corpus").alias("model"), "word", "n"), pieces, scores, rounds=1)
    log_weights, in_pieces = models.get("corpus", (prior(scores), 0.0))
    # The end mark is one more piece, seen once for each learned text.
    end = np.log10((ends + 1) / (in_pieces + ends + 2))
    log_weights = log_weights + np.log((in_pieces + 1) / (in_pieces + ends + 2))
    shared = spark.sparkContext.broadcast((pieces, log_weights))

    def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, weights = Lattice(shared.value[0]), shared.value[1][:, None]
        for batch in batches:
            found = lattice.log_likelihood(batch.column(0).to_pylist(), weights)[:, 0] / np.log(10)
            yield batch.append_column("score", pa.array(found))

    table = counts.mapInArrow(word_scores, "word binary, n long, score double")
    base = F.log10((F.col("n") + 0.1) / (tokens + 0.1 * (kinds + 1)))
    table = stored(table.select("word", "score", base.alias("base"), (F.col("n") > 0).cast("long").alias("known"), "n"), "word-scores")
    top = table.where(F.col("n") >= _frequent_from(table)).select("word", "known", "base", "score").toArrow()
    values = np.column_stack([top[c].to_numpy().astype(float) for c in ("known", "base", "score")])
    frequent = spark.sparkContext.broadcast((top["word"].to_pylist(), values))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with each document's sums over frequent words, and a row for each of its other words."""
        words, values = frequent.value
        places = dict(zip(words, range(len(words)), strict=True))
        values = np.vstack([values, np.zeros((1, 3))])
        for batch in batches:
            made: list[tuple] = []
            for row, name, learned, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3), strict=True):
                n, sums, rest = 0, np.zeros(3), Counter()
                for some in word_lists(text.as_py()):
                    at = np.fromiter((places.get(w, -1) for w in some), np.int64, len(some))
                    n, sums = n + len(some), sums + values[at].sum(axis=0)
                    rest.update([some[i] for i in np.flatnonzero(at < 0)])
                # No word holds a space, so this key meets no word.
                made.append((row, name, learned, b" %d" % row, 0, n, *sums.tolist()))
                made += [(row, None, None, word, times, 0, 0.0, 0.0, 0.0) for word, times in rest.items()]
                if len(made) > 100_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made, strict=True), types)), names)
                    made = []
            if made:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made, strict=True), types)), names)

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learned", "text")
    schema = StructType(
        [
            *numbered.schema.fields[:3],
            StructField("word", BinaryType()),
            StructField("times", LongType()),
            StructField("words", LongType()),
            *(StructField(c, DoubleType()) for c in ("known", "base", "score")),
        ]
    )
    for field in schema.fields:
        field.nullable = True
    types, names = list(to_arrow_schema(schema).types), schema.names
    parts = numbered.mapInArrow(split, schema)
    every = table.select("word", F.col("known").alias("k"), F.col("base").alias("b"), F.col("score").alias("s"))
    joined = parts.join(every, "word", "left")
    add = lambda own, one: F.sum(F.col(own) + F.col("times") * F.coalesce(one, F.lit(0)))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("learned").alias("learned"),
        F.sum("words").alias("words"),
        add("known", "k").alias("known"),
        add("base", "b").alias("base"),
        add("score", "s").alias("score"),
    )
    end_base = float(np.log10((ends + 0.1) / (tokens + 0.1 * (kinds + 1))))
    return sums.select(
        "doc_id",
        "learned",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + float(end)).alias("score"),
    )
