"""Packed sequences rebuilt into the documents' own token ids."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lexirank.llm.packing import hilbert_key, pack_sequences
from lexirank.llm.tokens import ByteTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(1)
    parts = ["the", " ", "  ", "\n", "\t ", "don't", "É", "12", "…", "\x1c", " ", "\U0001f600", "a.b", " word", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.choice([1, 5, 80]))) for _ in range(300)] + ["", "x" * 30_000, "word " * 9_000]


def expected_ids(some):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_ids_equal_those_of_the_tokenizer_definition():
    with open(VOCABULARY, "rb") as file:
        tokenizer = ByteTokenizer(file.read())
    some = texts()
    assert [tokenizer.encode(t).tolist() for t in some] == expected_ids(some)


def test_long_runs_of_white_space():
    with open(VOCABULARY, "rb") as file:
        tokenizer = ByteTokenizer(file.read())
    some = [" " * 2_000_000, "a" + "\n" * 1_500_000 + "b", " \t\u3000" * 5_000 + " word", "x  y" + "\xa0" * 20_000 + "\x1c" * 20_000 + "  z"]
    assert all(tokenizer.encode(t).tolist() == ids for t, ids in zip(some, expected_ids(some), strict=True))


def test_the_curve_visits_every_place_in_single_steps():
    for dimensions, bits in [(2, 3), (3, 2), (4, 2)]:
        places = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        key = hilbert_key(places, bits)
        assert sorted(key) == list(range(len(places)))
        assert (np.abs(np.diff(places[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_hold_every_id_once_without_gaps(spark):
    some = texts()
    rows = [(i, t, "clash") for i, t in enumerate(some)] + [(None, None, None), (3, some[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    got = pack_sequences(docs, VOCABULARY).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(expected_ids(some)):
        pieces = sorted(by_doc[i])
        joined = [x for _, piece, _ in pieces for x in piece]
        copies = 2 if i == 3 else 1
        assert sorted(joined) == sorted((ids + [1]) * copies) and {n for *_, n in pieces} == {len(ids) + 1}
        assert copies == 2 or joined == ids + [1]
    assert [ids for _, ids, _ in by_doc[None]] == [[1]]
    filled = []
    for sequence in sorted(by_sequence):
        at = 0
        for offset, length in sorted(by_sequence[sequence]):
            assert offset == at
            at += length
        filled.append(at)
    assert set(filled[:-1]) == {2048} and 0 < filled[-1] <= 2048 and sorted(by_sequence) == list(range(len(filled)))
    assert pack_sequences(docs.limit(0), VOCABULARY).count() == 0
