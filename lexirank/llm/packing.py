"""Training sequences packed from neighbouring documents along a space-filling curve.

Each document's token ids are hashed to a vector of a few dimensions, so
documents that share words lie close together.  The vectors' places along a
Hilbert curve, which visits neighbouring places one after another, order the
documents.  Laid end to end in that order, the documents are cut every 2048
tokens: each sequence holds related documents, and only the last one is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lexirank.llm.storage import stored
from lexirank.llm.tokens import ByteTokenizer
from lexirank.operators.ranking import sum_before

LENGTH = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 15
_SEED = 7


def hilbert_key(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (a row each) below ``2**bits``.

    Works down from the highest bit: each level's quadrant turns and mirrors the
    curve inside it, and the Gray code of the turned coordinates numbers them.
    """
    x = places.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for i in range(n):
            upper = (x[i] & side) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & side - 1)
            x[0] ^= np.where(upper, side - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & 1 << level, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def _place(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A document's coordinates: the mean direction of its distinct ids, spread over the cube."""
    distinct = np.flatnonzero(np.bincount(ids, minlength=1)) if len(ids) > 20_000 else np.unique(ids)
    mean = directions[distinct].sum(axis=0) / np.sqrt(max(1, len(distinct)))
    return ((1 << BITS) / (1 + np.exp(-1.7 * mean))).astype(np.int64).clip(0, (1 << BITS) - 1)


def _tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(row, doc_id, curve, n, ids)``; ids end with the end mark and are compressed."""
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = ByteTokenizer(shared.value), zstandard.ZstdCompressor(level=1)
        directions = np.random.default_rng(_SEED).standard_normal((tokenizer.size, DIMENSIONS))
        for batch in batches:
            places, sizes, packed = [], [], []
            for text in batch.column(2):
                ids = tokenizer.encode(text.as_py())
                places.append(_place(ids, directions))
                sizes.append(len(ids) + 1)
                packed.append(packer.compress(np.append(ids, tokenizer.dtype.type(END_ID)).tobytes()))
            curve = hilbert_key(np.array(places).reshape(-1, DIMENSIONS), BITS)
            columns = [batch.column(0), batch.column(1).cast(id_type), pa.array(curve), pa.array(sizes), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "curve", "n", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, doc_id {kind}, curve long, n long, ids binary")


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each piece of a document: where it comes from, where it goes, and its ids.

    ``vocabulary`` is the ``.tiktoken`` file of a byte-level BPE tokenizer.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (with the end mark, id 1), ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit
    integers).  Sequences are filled without gaps; all but the last hold
    ``length`` ids.  A null or empty text is its end mark alone.  Rows that
    repeat an id are packed as documents of their own.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokenized = stored(_tokenized(docs, vocabulary), "token-ids")
    order = [F.col("curve"), F.col("row")]
    places = sum_before(tokenized.select("curve", "row", "n"), order, "n", "before").select("row", "before")
    with open(vocabulary, "rb") as file:
        kept_as = ByteTokenizer(file.read()).dtype
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        types = [id_type, *[pa.int64()] * 5, pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            pieces: list[tuple] = []
            held = 0
            for name, before, packed in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2), strict=True):
                ids = np.frombuffer(unpacker.decompress(packed.as_py()), kept_as).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(before + start, length)
                    size = min(length - offset, len(ids) - start)
                    pieces.append((name, start, size, len(ids), sequence, offset, ids[start : start + size].tobytes()))
                    start, held = start + size, held + size
                    if held > 1 << 21:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*pieces, strict=True), types)), names)
                        pieces, held = [], 0
            if pieces:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*pieces, strict=True), types)), names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return tokenized.join(places, "row").select("doc_id", "before", "ids").mapInArrow(cut, schema)
