"""Language identification by unigram piece models summed over all segmentations.

Each language has its own probabilities for the pieces of one public vocabulary,
re-estimated from labelled texts.  A text's probability under a language sums
over every way to cut its words into pieces, so the answer does not hang on one
tokenization.  The prediction is the language with the largest posterior.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lexirank.llm.lattice import Lattice, fit, read_vocabulary
from lexirank.llm.storage import stored
from lexirank.llm.words import WordValues, word_lists

UNDETERMINED = "und"
#: Labelled documents that a language's model is fitted on, about; a sample where there are more.
FITTED_DOCUMENTS = 2_000
#: Words gathered for one scoring call.
_TOGETHER = 200_000


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    """About ``size`` documents of each language, chosen by a hash of their text."""
    rows = labelled.groupBy("lang").count().collect()
    if not rows:
        return labelled
    share = F.create_map(*(F.lit(x) for r in rows for x in (r["lang"], min(1.0, size / r["count"]))))
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for words in word_lists(text.as_py()):
                counts.update((lang, w) for w in words)
        langs, words = zip(*counts, strict=True) if counts else ((), ())
        columns = [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["model", "word", "n"])


def fit_languages(
    labelled: DataFrame, vocabulary: str, size: int = FITTED_DOCUMENTS, rounds: int = 2
) -> tuple[list[str], np.ndarray]:
    """Languages and their piece log probabilities (a column each) from ``(lang, text)`` rows.

    ``vocabulary`` is a file that :func:`~lexirank.llm.lattice.read_vocabulary`
    reads.  Rows with a null language or text teach nothing.
    """
    pieces, scores = read_vocabulary(vocabulary)
    rows = _sample(labelled.where("lang is not null and text is not null"), size).select("lang", F.col("text").cast("binary"))
    words = rows.mapInArrow(_word_counts, "model string, word binary, n long")
    words = stored(words.groupBy("model", "word").agg(F.sum("n").alias("n")), "language-words")
    models = fit(words, pieces, scores, rounds)
    langs = sorted(models)
    return langs, np.stack([models[k][0] for k in langs], axis=1) if langs else np.zeros((len(pieces), 0))


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_languages(docs: DataFrame, languages: tuple[list[str], np.ndarray], vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior of that language from 0 to 1.

    A null text, one without a letter, or any text when no language was learned
    gets ``und`` and 0.  Ties go to the alphabetically first language.  Columns
    of ``docs`` that have these names are replaced.
    """
    langs, log_weights = languages
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((read_vocabulary(vocabulary)[0], log_weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, weights = shared.value
        lattice = Lattice(pieces)
        values = WordValues(lambda words: lattice.log_likelihood(words, weights))

        def scored(texts: Iterator[bytes | None]) -> np.ndarray:
            """Log likelihood of each text under each language; nan where undetermined."""
            out, words, owners = [], [], []

            def settle() -> None:
                if words:
                    np.add.at(sums, np.repeat([o for o, _ in owners], [n for _, n in owners]), values.of(words))
                    words.clear()
                    owners.clear()

            texts = list(texts)
            sums = np.zeros((len(texts), len(langs)))
            for i, data in enumerate(texts):
                if not data or not _has_letter(data):
                    out.append(i)
                    continue
                for some in word_lists(data):
                    words += some
                    owners.append((i, len(some)))
                    if len(words) > _TOGETHER:
                        settle()
            settle()
            sums[out] = np.nan
            return sums

        for batch in batches:
            sums = scored(None if x is None else x.encode() for x in batch.column(at).to_pylist())
            known = ~np.isnan(sums).any(axis=1) & bool(langs)
            best, score = np.zeros(len(sums), int), np.zeros(len(sums))
            if known.any():
                some = sums[known] - sums[known].max(axis=1, keepdims=True)
                best[known] = some.argmax(axis=1)
                score[known] = 1 / np.exp(some).sum(axis=1)
            names = [langs[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def keep_known_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` whose language can be told, with ``lang`` set to it; ``lang`` also labels the texts learned from."""
    languages = fit_languages(docs.select("lang", "text"), vocabulary)
    # Numbered names, so that no column of ``docs`` is taken for a result.
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    found = identify_languages(docs.withColumnsRenamed(names), languages, vocabulary, names["text"]).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*(F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in names.items()))
