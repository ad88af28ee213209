"""Subword lattices: the probability of a word over all ways to cut it into pieces.

A unigram model gives every piece of a fixed vocabulary a probability.  A word's
probability is the sum, over all segmentations into pieces, of the product of
their probabilities.  A forward pass over the word's bytes computes it in log
space; with a backward pass it also gives each piece's expected count, from which
:func:`fit` re-estimates the probabilities (expectation maximisation).

A word is preceded by the space that vocabularies mark word starts with.  Words
of up to ``SHORT`` bytes are processed many at a time, grouped by length.  Longer
ones are followed one by one, with the pieces of a stretch of bytes in memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest word that is processed together with others, in bytes.
SHORT = 48
#: Bytes of a long word whose pieces are looked up at once.
STRETCH = 1 << 13
_CELLS = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces and scores of a ``.tiktoken`` rank file or a sentencepiece ``.model``.

    Ranks count as negative scores, as in byte-pair ``.model`` files.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        found = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                found.append((bytes([int(piece[3:5], 16)]), model.get_score(i)))
            elif not model.is_control(i) and not model.is_unknown(i):
                found.append((piece.replace("▁", " ").encode(), model.get_score(i)))
    else:
        with open(path, "rb") as lines:
            found = [(base64.b64decode(piece), -float(rank)) for piece, rank in map(bytes.split, lines)]
    best: dict[bytes, float] = {}
    for piece, score in found:
        best[piece] = max(score, best.get(piece, score))
    for byte in range(256):  # every text can be segmented
        best.setdefault(bytes([byte]), min(best.values()))
    return list(best), np.array(list(best.values()))


class Lattice:
    """A vocabulary prepared for finding all its pieces in many words at once."""

    def __init__(self, pieces: list[bytes]):
        keys = np.zeros(len(pieces), np.uint64)
        lengths = np.array([len(p) for p in pieces])
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            data = np.frombuffer(b"".join([pieces[i] for i in same]), np.uint8).reshape(-1, length)
            for i in range(length):
                keys[same] = self._step(keys[same], data[:, i])
        self.size, self.longest = len(pieces), int(lengths.max())
        self._keys = np.append(keys, 0)
        self._order = np.argsort(keys)
        # Most pieces are alone in their slot; the others are found by binary search.
        self._slots = np.full(1 << 20, self.size, np.int32)
        slots = keys >> np.uint64(44)
        self._slots[slots] = np.arange(self.size)
        self._shared = np.bincount(slots.astype(np.int64), minlength=1 << 20) > 1

    @staticmethod
    def _step(key: np.ndarray, byte: np.ndarray) -> np.ndarray:
        key = (key ^ byte.astype(np.uint64) + np.uint64(1)) * _FACTOR
        return key ^ key >> np.uint64(29)

    def _pieces(self, data: np.ndarray) -> np.ndarray:
        """``found[l - 1, end, word]``: the piece of length l that ends there, or ``size``."""
        length, n = data.shape
        found = np.full((min(self.longest, length), length + 1, n), self.size, np.int32)
        key = np.zeros(data.shape, np.uint64)
        for size in range(1, len(found) + 1):
            key = self._step(key[: length - size + 1], data[size - 1 :])
            slot = key >> np.uint64(44)
            piece = self._slots[slot]
            piece[self._keys[piece] != key] = self.size
            if len(again := np.flatnonzero(self._shared[slot] & (piece == self.size))):
                wanted = key.ravel()[again]
                at = self._order[np.minimum(np.searchsorted(self._keys[:-1], wanted, sorter=self._order), self.size - 1)]
                piece.ravel()[again] = np.where(self._keys[at] == wanted, at, self.size)
            found[size - 1, size:] = piece
        return found

    def _groups(self, parts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of equally long short words, and their bytes, a column for each."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        for length in np.unique(lengths[lengths <= SHORT]):
            same = np.flatnonzero(lengths == length)
            step = max(1, _CELLS // int(length))
            for a in range(0, len(same), step):
                some = same[a : a + step]
                data = np.frombuffer(b"".join([parts[i] for i in some]), np.uint8).reshape(len(some), length)
                yield some, np.ascontiguousarray(data.T)

    def _ends(self, word: bytes, backward: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each position of a long word, the lengths and numbers of all pieces that end there."""
        turn = -1 if backward else 1
        for a in range(0, len(word), STRETCH)[::turn]:
            first = max(0, a + 1 - self.longest)
            data = np.frombuffer(word[first : a + STRETCH], np.uint8)[:, None]
            found = self._pieces(data)[:, a - first + 1 :, 0].T
            at, length = np.nonzero(found < self.size)
            cuts = np.searchsorted(at, np.arange(len(found) + 1))
            pieces = found[at, length]
            for i in range(len(found))[::turn]:
                yield a + i + 1, length[cuts[i] : cuts[i + 1]] + 1, pieces[cuts[i] : cuts[i + 1]]

    def _long_likelihood(self, word: bytes, log_weights: np.ndarray) -> np.ndarray:
        """Log probability of a long word under each model; only the nearest values are kept."""
        kept = self.longest + 1
        alpha = np.zeros((kept, log_weights.shape[1]))
        for end, length, pieces in self._ends(word):
            ways = alpha[(end - length) % kept] + log_weights[pieces]
            alpha[end % kept] = np.logaddexp.reduce(ways, axis=0)
        return alpha[len(word) % kept]

    def _long_counts(self, word: bytes, log_weights: np.ndarray, total: np.ndarray, count: float) -> None:
        """Add the expected pieces of a long word that occurs ``count`` times to ``total``."""
        alpha = np.zeros(len(word) + 1)
        for end, length, pieces in self._ends(word):
            alpha[end] = np.logaddexp.reduce(alpha[end - length] + log_weights[pieces])
        beta = np.full(len(word) + 1, -np.inf)
        beta[-1] = 0
        for end, length, pieces in self._ends(word, backward=True):
            through = log_weights[pieces] + beta[end]
            total[pieces] += count * np.exp(alpha[end - length] + through - alpha[-1])
            beta[end - length] = np.logaddexp(beta[end - length], through)

    def _forward(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``alpha[end, word, model]``: log probability of all segmentations up to a position."""
        longest, ends, n = found.shape
        alpha = np.zeros((ends, n, weights.shape[1]))
        # The nearest values as plain numbers, and the logarithm of what they were divided by.
        near, scale = np.ones_like(alpha), np.zeros(alpha.shape[1:])
        for end in range(1, ends):
            reach = min(longest, end)
            near[end] = (near[end - reach : end][::-1] * weights[found[:reach, end]]).sum(axis=0)
            alpha[end] = np.log(near[end]) + scale
            if end % 8 == 0:
                near[max(0, end - longest) : end + 1] /= near[end].copy()
                scale = alpha[end]
        return alpha

    def log_likelihood(self, words: list[bytes], log_weights: np.ndarray) -> np.ndarray:
        """Natural log probability of each word under each model, a column per model."""
        weights = np.exp(np.vstack([log_weights, np.full((1, log_weights.shape[1]), -np.inf)]))
        out = np.zeros((len(words), log_weights.shape[1]))
        parts = [b" " + w for w in words]
        for owner, data in self._groups(parts):
            out[owner] = self._forward(self._pieces(data), weights)[-1]
        for i, part in enumerate(parts):
            if len(part) > SHORT:
                out[i] = self._long_likelihood(part, log_weights)
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Expected occurrences of each piece in words that occur ``counts`` times."""
        weights = np.append(log_weights, -np.inf)[:, None]
        total = np.zeros(self.size + 1)
        parts = [b" " + w for w in words]
        for i, part in enumerate(parts):
            if len(part) > SHORT:
                self._long_counts(part, log_weights, total, counts[i])
        for owner, data in self._groups(parts):
            found = self._pieces(data)
            longest, ends, n = found.shape
            alpha = self._forward(found, np.exp(weights))[:, :, 0]
            beta = np.full((ends, n), -np.inf)
            beta[-1] = 0
            for end in range(ends - 1, 0, -1):  # complete once all longer ends are done
                for size in 1 + np.flatnonzero((found[:end, end] < self.size).any(axis=1)):
                    through = weights[found[size - 1, end], 0] + beta[end]
                    share = np.exp(alpha[end - size] + through - alpha[-1])
                    total += np.bincount(found[size - 1, end], counts[owner] * share, self.size + 1)
                    beta[end - size] = np.logaddexp(beta[end - size], through)
        return total[:-1]


def prior(scores: np.ndarray) -> np.ndarray:
    """Log probabilities that fall with a piece's rank, as word frequencies do."""
    weights = 1 / (10 + scores.max() - scores)
    return np.log(weights / weights.sum())


def fit(words: DataFrame, pieces: list[bytes], scores: np.ndarray, rounds: int) -> dict[str, tuple[np.ndarray, float]]:
    """Log probabilities of all pieces, and their total count, for each model.

    ``words`` has columns ``model``, ``word`` (binary) and ``n``.  Spark computes
    expected counts where the words are; what reaches the caller has a row for
    each model and piece at most.
    """
    base = prior(scores)
    models: dict[str, tuple[np.ndarray, float]] = {}
    shared = words.sparkSession.sparkContext.broadcast(pieces)
    for _ in range(rounds):
        current = {name: weights for name, (weights, _) in models.items()}

        def run(batches: Iterator[pa.RecordBatch], current: dict[str, np.ndarray] = current) -> Iterator[pa.RecordBatch]:
            lattice, sums = Lattice(shared.value), {}
            for batch in batches:
                for name in pc.unique(batch.column(0)).to_pylist():
                    rows = batch.filter(pc.equal(batch.column(0), name))
                    counts = rows.column(2).to_numpy(zero_copy_only=False).astype(float)
                    found = lattice.expected_counts(rows.column(1).to_pylist(), counts, current.get(name, base))
                    sums[name] = sums.get(name, 0) + found
            for name, found in sums.items():
                some = np.flatnonzero(found)
                columns = [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(found[some])]
                yield pa.RecordBatch.from_arrays(columns, ["model", "piece", "n"])

        expected = words.select("model", "word", "n").mapInArrow(run, "model string, piece long, n double")
        models = {}
        totals = expected.groupBy("model", "piece").agg(F.sum("n").alias("n")).toPandas()
        for name, rows in totals.groupby("model"):
            counts = np.bincount(rows["piece"], rows["n"], len(pieces))
            # The vocabulary's own scores, worth one occurrence a piece, keep unseen pieces possible.
            smoothed = counts + np.exp(base) * len(pieces)
            models[name] = (np.log(smoothed / smoothed.sum()), float(counts.sum()))
    return models
