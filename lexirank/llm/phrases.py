"""Set phrases of a corpus, from sorted streams of phrase counts.

A phrase sticks together if it occurs far more often than its parts would lead
one to expect.  That takes three kinds of counts for every phrase: of what it
begins with, of what it ends with, and of the longer phrases around it.

Tasks count phrases in blocks of words, sorted and folded before the shuffle.
The counts of each length are then read as two streams, in prefix order (by all
words but the last) and in suffix order (by all words but the first).  Merging a
stream in step with that of the next shorter phrases gives the counts of all
beginnings or endings; going back the other way gives the most frequent longer
phrase.  These are merge joins over sorted rows, with no hash table to fit in
memory.

A phrase is no more frequent than any part of it.  So phrases of three words and
more are counted only where both phrases of one word less are frequent; a bit
table of fixed size tells that to the tasks.  Where it errs, it lets a rare
phrase through, which its own count then removes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexirank.llm.storage import stored

UNKNOWN = "und"
#: Words that a task counts together.
BLOCK_WORDS = 1_000_000
#: Size of the table of frequent phrases, in bits, as a power of two.
TABLE_BITS = 27
#: Bytes of a text that are split at once.
_SPLIT_BYTES = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z and turns every character that ends a piece of text into a full stop.
_PLAIN = bytes(46 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _phrase_hash(lang: str, parts: list[np.ndarray]) -> np.ndarray:
    """One number for each phrase, from the hashes of its first words, its second words and so on."""
    total = np.uint64(xxh64_intdigest(lang))
    for part in parts:
        total = (total ^ part) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def _bits(phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two places of each phrase in the bit table: number of a 64-bit entry, and bit."""
    for part in (phrases, phrases >> np.uint64(32)):
        yield (part >> np.uint64(6)) & np.uint64((1 << TABLE_BITS - 6) - 1), np.uint64(1) << (part & np.uint64(63))


def _frequent_table(phrases: DataFrame) -> np.ndarray:
    """Bit table of ``(lang, phrase)`` rows that all have equally many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                some = batch.filter(pc.equal(batch["lang"], lang))["phrase"].cast(pa.binary()).to_pylist()
                parts = zip(*(p.split(b" ") for p in some), strict=True)
                for entry, bit in _bits(_phrase_hash(lang, [_hashes(list(p)) for p in parts])):
                    yield pa.RecordBatch.from_arrays([pa.array(entry.astype(np.int64)), pa.array(bit.view(np.int64))], ["entry", "bit"])

    entries = phrases.select("lang", "phrase").mapInArrow(run, "entry long, bit long").groupBy("entry").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[entries["entry"].to_numpy()] = entries["bits"].to_numpy().view(np.uint64)
    return table


class PhraseCounter:
    """Counts phrases of one language, a block of words at a time.

    It counts those of ``shortest`` to ``longest`` words; with a table of
    frequent phrases, only those of ``longest`` words whose parts are in it.
    """

    def __init__(self, lang: str, shortest: int, longest: int, table: np.ndarray | None = None):
        self.lang, self.shortest, self.longest, self.table = lang, shortest, longest, table
        self._start([])

    def _start(self, words: list[bytes]) -> None:
        # Number 0 is a break, which no phrase crosses.
        self._numbers: defaultdict[bytes, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._numbers[b"."]
        self._held: list[np.ndarray] = []
        self.size = 0
        self.add(words)

    def add(self, words: list[bytes]) -> None:
        self._held.append(np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def _frequent(self, words: np.ndarray, starts: np.ndarray, names: list[bytes]) -> np.ndarray:
        """Whether both phrases of one word less are in the table."""
        hashes, frequent = _hashes(names), np.ones(len(starts), bool)
        for first in (0, 1):
            parts = [hashes[words[starts + i]] for i in range(first, first + self.longest - 1)]
            for entry, bit in _bits(_phrase_hash(self.lang, parts)):
                frequent &= (self.table[entry] & bit) > 0
        return frequent

    def counts(self, last: bool) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Number of words, phrases and their counts, for each length.

        Phrases are counted where they start.  The last few words start phrases
        that may go on, so they wait for the next block, unless this is the last.
        """
        words = np.concatenate([*self._held, np.zeros(self.longest - 1 if last else 0, np.int64)])
        end = max(0, len(words) - self.longest + 1)
        names = list(self._numbers)
        known = pa.array(names, pa.large_binary())
        starts = np.flatnonzero(words[:end])
        if self.table is not None:
            for i in range(1, self.longest):
                starts = starts[words[starts + i] > 0]
            starts = starts[self._frequent(words, starts, names)]
        phrases, keys, space = known, words[starts], pa.scalar(b" ", pa.large_binary())
        for size in range(1, self.longest + 1):
            if size > 1:
                following = words[starts + size - 1]
                starts, keys = starts[following > 0], (keys * len(names) + following)[following > 0]
            distinct, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
            before, added = np.divmod(distinct, len(names))
            last_words = known.take(pa.array(added))
            phrases = last_words if size == 1 else pc.binary_join_element_wise(phrases.take(pa.array(before)), last_words, space)
            if size >= self.shortest:
                yield size, phrases, counts
        self._start([names[i] for i in words[end:]])


def _split(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, with a full stop at every break and at the end."""
    start = 0
    while start < len(text):
        end = start + _SPLIT_BYTES
        while end < len(text) and text[end] not in b" \t\n":
            end += 1
        yield text[start:end].translate(_PLAIN).replace(b".", b" . ").split()
        start = end
    yield [b"."]


def phrase_counts(texts: DataFrame, shortest: int, longest: int, parts: DataFrame | None = None) -> DataFrame:
    """``(lang, words, phrase, n)``: how often each phrase of so many words occurs in ``(lang, text)`` rows.

    With ``parts``, the frequent phrases of one word less than ``longest``, only
    phrases that consist of such are sure to be counted.  Where single words are
    counted, a row with 0 words holds the language's number of words.
    """
    shared = None if parts is None else texts.sparkSession.sparkContext.broadcast(_frequent_table(parts))
    names = ["lang", "words", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}

        def passed(last: bool) -> Iterator[pa.RecordBatch]:
            for lang, counter in counters.items():
                for size, phrases, counts in counter.counts(last):
                    some = [(size, phrases, counts)]
                    if size == 1:
                        some.append((0, pa.array([b""], pa.large_binary()), np.array([counts.sum()])))
                    for words, found, n in some:
                        for a in range(0, len(n), 50_000):
                            part = found[a : a + 50_000].cast(pa.large_string()).cast(pa.string())
                            columns = [pa.array([lang] * len(part), pa.string()), pa.array([words] * len(part), pa.int32()), part, pa.array(n[a : a + 50_000])]
                            yield pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if lang not in counters:
                    counters[lang] = PhraseCounter(lang, shortest, longest, shared and shared.value)
                for words in _split(text.as_py()):
                    counters[lang].add(words)
                    if sum(c.size for c in counters.values()) > BLOCK_WORDS:
                        yield from passed(last=False)
        yield from passed(last=True)

    found = texts.mapInArrow(run, "lang string, words int, phrase string, n long")
    # Blocks are folded already, so another fold before the shuffle would only take memory.
    key = ["lang", "words", "phrase"]
    return found.repartition(*key).groupBy(*key).agg(F.sum("n").alias("n"))


def _merged(stream: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Two streams read in step, both sorted by language and ``key``."""
    return stream.hint("merge").join(other, ["lang", key], how)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times, the strongest ``top`` of each language.

    ``docs`` holds ``lang`` and ``text``; other columns don't matter.  A null text
    is empty, a null language is ``und``.  A-Z are lower-cased.  Line ends and
    ``. , ; : ! ?`` end a phrase, spaces and tabs separate words.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences),
    ``l`` and ``r`` (occurrences of its two parts), ``n`` (words of the language)
    and ``score``: a million times ``a * a / (l * r)``, rounded down, at the cut
    where that is lowest.  A phrase is left out if a longer one that holds it
    makes up ``share`` percent of its occurrences or more.  Ties go to the more
    frequent phrase, then to the first in byte order.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = stored(phrase_counts(texts, 1, 2).where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts")
    of_size = lambda table, size: table.where(F.col("words") == size).select("lang", "phrase", F.col("n").alias("a"))
    nothing = F.array().cast("array<bigint>")
    # Counts of a phrase's first 1, 2, ... words, and of the words that remain.
    shorter = of_size(counts, 1).select("*", nothing.alias("begins"), nothing.alias("ends"))
    levels: list[DataFrame] = []
    for size in range(2, longest + 1):
        if size > 2:
            counted = phrase_counts(texts, size, size, shorter)
            level = of_size(counted.where(F.col("n") >= least), size)
        else:
            level = of_size(counts, size)
        level = level.select(
            "*",
            F.expr("left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)").alias("start"),
            F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("rest"),
        )
        starts = shorter.select("lang", F.col("phrase").alias("start"), F.array_append("begins", F.col("a")).alias("begins"))
        rests = shorter.select("lang", F.col("phrase").alias("rest"), F.array_prepend("ends", F.col("a")).alias("ends"))
        shorter = stored(_merged(_merged(level, starts, "start"), rests, "rest"), "phrases")
        levels.append(shorter)

    columns = ["lang", "phrase", "a", "begins", "ends"]
    kept = levels[-1].select(columns)
    # No phrase is more frequent than its parts, so phrases of one word more decide for all longer ones.
    for level, longer in zip(levels, levels[1:], strict=False):
        for side in ("start", "rest"):
            around = longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("a").alias("around"))
            level = _merged(level, around, "phrase", "left").where(F.coalesce(100 * F.col("around") < share * F.col("a"), F.lit(True))).drop("around")
        kept = kept.unionByName(level.select(columns))

    # Products of two counts can pass 64 bits.
    score = "cast(a as decimal(15)) * cast(a as decimal(15)) * 1000000BD div (cast(l as decimal(15)) * cast(ends[i] as decimal(15)))"
    cuts = F.expr(f"array_min(transform(begins, (l, i) -> struct({score} as score, i, l, ends[i] as r)))")
    of_language = counts.where(F.col("words") == 0).select("lang", "n")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = best.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
    return best.join(of_language, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
