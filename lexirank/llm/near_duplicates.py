"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's 64-bit fingerprint is the majority vote, bit by bit, over the
hashes of its word shingles.  Documents whose fingerprints differ in at most
two bits are linked, and a group is everything reachable over links.

Finding those pairs without comparing all fingerprints rests on the perfect
binary Golay code: every 23-bit word lies within three bits of exactly one of
4096 codewords.  A fingerprint segment gets the indices of the codewords that it
and its one-bit neighbours decode to (one or six of them).  Two segments at most
two bits apart have a common neighbour between them, so they share an index.  A
fingerprint is cut into three segments, of which two differing bits leave one
untouched; a key is that segment as it is plus one codeword index of the next.

Keys held by two fingerprints name a candidate pair, which is verified.  Where
more meet, as in a large family of near copies, all members are linked through
the words within one bit of them instead: at most 65 fingerprints surround a
word, so no group grows with the data and no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.components import components
from lexirank.llm.storage import stored

SHINGLE_SEED = 42
#: First bit and width of the fingerprint's three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
_HASHES_AT_ONCE = 1 << 15


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator: 0 for codewords."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= np.where(word >> bit & 1, GOLAY << (bit - 11), 0)
    return word


def _error_patterns() -> np.ndarray:
    """The error of at most three bits that leaves each of the 2048 remainders."""
    single = 1 << np.arange(23)
    errors = {0}
    for _ in range(3):
        errors |= {e | int(b) for e in errors for b in single}
    errors = np.array(sorted(errors))
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


_ERRORS = _error_patterns()


def codeword_indices(segment: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each segment and its one-bit neighbours, -1 where repeated."""
    near = segment[:, None] ^ np.concatenate([[0], 1 << np.arange(width)])
    found = np.sort((near ^ _ERRORS[_remainder(near)]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits over the shingle hashes, as a signed integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    ones = np.zeros(64, np.int64)
    while (some := np.fromiter(islice(hashes, _HASHES_AT_ONCE), np.uint64)).size:
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = ones * 2 > len(words) - size + 1
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, text_hash)`` of every row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            columns = [batch.column(0), pa.array(prints, pa.int64()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "text_hash"])

    some = [F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("text_hash")]
    return docs.select(some).mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def _keys(prints: DataFrame) -> DataFrame:
    """``(key, fingerprint)``: up to eighteen keys of each fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            parts = [own >> first & (1 << width) - 1 for first, width in SEGMENTS]
            for i, exact in enumerate(parts):
                j = (i + 1) % len(parts)
                index = codeword_indices(parts[j], SEGMENTS[j][1])
                row, column = np.nonzero(index >= 0)
                key = i << 34 | exact[row] << 12 | index[row, column]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: links whose components are those of all pairs within ``max_bits``."""
    keys = _keys(prints)
    met = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    met = stored(met.where("n > 1"), "candidates")
    pairs = met.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")

    crowded = keys.join(met.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    around = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"), "fingerprint"
    )
    members = around.groupBy("word").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    if max_bits == 2:
        centre = F.array_min("members")
    else:
        members, centre = members.where(F.array_contains("members", F.col("word"))), F.col("word")
    return pairs.union(members.select(centre.alias("a"), F.explode("members").alias("b")).where("a != b"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, doc_id: str, text: str) -> DataFrame:
    """``(doc_id, fingerprint, text_hash, root, component_id)`` of every row; ``root`` is a fingerprint that names the group."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    prints = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, a row for each row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` (1 or 2) differing bits.
    Texts are lower-cased (A-Z) and split on ASCII white space; a text with
    fewer words than ``shingle`` is one shingle, and null or wordless texts
    have fingerprint zero and are linked like any other.  Rows with a null id
    take part but never name a group.  Other columns are ignored.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, shingle, max_bits, doc_id, text).select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only one row of each near-duplicate group, one with the smallest ``doc_id``.

    Rows that share an id but not their text may belong to different groups, and
    then each counts for its own.  Rows without an id belong to no group that
    could name them and stay.
    """
    grouped = _grouped(docs, shingle, max_bits, "doc_id", "text").where("doc_id = component_id")
    kept = grouped.groupBy("root", "doc_id").agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash")
    hashed = docs.select(F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"), "doc_id")
    found = hashed.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return found.select("row.*").unionByName(docs.where("doc_id is null"))
