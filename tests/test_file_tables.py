"""Jobs over the chapter_files table against a plain-Python reading of its rows."""

from __future__ import annotations

import gzip
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lexirank.operators.concordance import find_phrases
from lexirank.plans import tables
from tests.helpers import data_dir, rows_of

RAW_LINE = re.compile(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
WORD = re.compile(r"[a-z]+")
BOM = b"\xef\xbb\xbf"


def _rows(scale):
    table = pq.read_table(os.path.join(data_dir(scale), "chapter_files.parquet"), columns=["path", "content"])
    return list(zip(table.column("path").to_pylist(), table.column("content").to_pylist()))


def _hidden(name):
    return name.startswith(("_", "."))


def _expected_lines(scale):
    out = []
    for path, content in _rows(scale):
        name = path.rsplit("/", 1)[-1]
        if _hidden(name):
            continue
        data = gzip.decompress(content) if name.endswith(".gz") else content
        offset = 0
        for i, m in enumerate(RAW_LINE.finditer(data)):
            raw = m.group(0)
            body = raw
            if raw.endswith(b"\r\n"):
                body = raw[:-2]
            elif raw.endswith((b"\r", b"\n")):
                body = raw[:-1]
            if i == 0 and body.startswith(BOM):
                body = body[len(BOM):]
            out.append((path, name, offset, body.decode("utf-8", errors="replace")))
            offset += len(raw)
    return out


SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_line_offsets(spark, scale):
    got = Counter(tuple(r) for r in tables.line_offsets(spark, data_dir(scale)).collect())
    assert got == Counter(_expected_lines(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_positional_postings(spark, scale):
    expected = Counter()
    for path, _, offset, text in _expected_lines(scale):
        for w in WORD.findall(text.lower()):
            expected[(w, path, offset)] += 1
    got = {(r.word, r.path, r.byte_offset): r.cnt for r in tables.positional_postings(spark, data_dir(scale)).collect()}
    assert got == dict(expected)


def _expected_phrases(lines, phrases, around=5):
    """Occurrences found by trying every word of every file."""
    files = {}
    for path, _, offset, text in lines:
        files.setdefault(path, []).extend((w, offset) for w in WORD.findall(text.lower()))
    out = Counter()
    for path, placed in files.items():
        text = [w for w, _ in placed]
        for phrase in phrases:
            parts = WORD.findall(phrase.lower())
            for i in range(len(text)) if parts else ():
                end = i + len(parts)
                if text[i:end] == parts:
                    before, after = text[max(0, i - around) : i], text[end : end + around]
                    out[(phrase, path, i, placed[i][1], " ".join(before), " ".join(after))] += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_phrase_concordance(spark, scale):
    expected = _expected_phrases(_expected_lines(scale), tables.DEFAULT_PHRASES)
    assert rows_of(tables.phrase_concordance(spark, data_dir(scale))) == expected and expected


def test_phrases_overlap_and_cross_lines(spark):
    texts = ["a b", "", "A!", "b a b c d e f g", "...", "a"]
    lines = [("/in/x", "x", 10 * i, t) for i, t in enumerate(texts)] + [("/in/y", "y", 0, "b")]
    df = spark.createDataFrame(lines, "path string, doc string, byte_offset long, text string")
    phrases = ["a b a", "b", "g, a", "a b a b a b a b", "7"]
    assert rows_of(find_phrases(df, phrases)) == _expected_phrases(lines, phrases)
    assert find_phrases(df, ["7"]).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_validate_corpus_files(spark, scale):
    rows = _rows(scale)
    names = Counter(p.rsplit("/", 1)[-1] for p, _ in rows if not _hidden(p.rsplit("/", 1)[-1]))
    expected = {}
    for path, content in rows:
        name = path.rsplit("/", 1)[-1]
        hidden = _hidden(name)
        compressed = name.endswith(".gz") and not hidden
        data = gzip.decompress(content) if compressed else content
        ends = len(re.findall(rb"\r\n|\r|\n", data))
        lines = 0 if hidden else ends + (1 if data and not data.endswith((b"\r", b"\n")) else 0)
        try:
            data.decode("utf-8")
            invalid = False
        except UnicodeDecodeError:
            invalid = True
        shared = not hidden and names[name] > 1
        expected[path] = (path, name, hidden, compressed, len(data), lines, invalid, shared)
    got = {r.path: tuple(r) for r in tables.validate_corpus_files(spark, data_dir(scale)).collect()}
    assert got == expected
