"""Personal data in text: fixed patterns, and a semi-Markov random field for other spellings.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual form.  The same data is also written otherwise: a phone number
without its ``+``, a card split by dots.  A semi-Markov conditional random field
finds those.  It works on runs of digit groups and scores whole candidate spans
(their group sizes, separators, digit count, check digit and the word before),
and dynamic programming over spans of bounded length picks boundaries and kinds
of a run together.

It learns from the patterns' own finds, however rare, and from runs of digits
without any; both are drawn from all texts.  What defines a
pattern, such as the ``+``, is no feature, so the model carries over to spans
that lack it.  Pattern finds always stay; the model adds spans beside them.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexirank.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: The most runs of digits that the model learns from: so many with a pattern find, and so many without.
FITTED_RUNS = 2_000
#: Digit groups in one span at most.
LONGEST = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only at a whole number finds the same matches and keeps long numbers linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_RUN = re.compile(r"(?<![^\W_])[0-9]++(?:[ ().+/-]{1,3}[0-9]++)*+(?![^\W_])")
_GROUP = re.compile(r"[0-9]+")
_CUE = re.compile(r"(?i)(?:(phone|tel|call|mobile|fax)|(card|visa|credit)|(ip|host|server))\W{0,3}\Z")

Span = tuple[int, int, int, bool]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end, True)`` of every pattern find, by kind and start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end, True))
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span(), True))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span(), True))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span(), True))
    return found


class Run:
    """A run of digit groups in a text, with the features of each candidate span."""

    def __init__(self, text: str, start: int, end: int):
        self.groups = [m.span() for m in _GROUP.finditer(text, start, end)]
        self.spans: list[tuple[int, int]] = []
        features = []
        cue = _CUE.search(text[max(0, start - 12) : start])
        cues = [bool(cue and cue[i]) for i in (1, 2, 3)]
        for i in range(len(self.groups)):
            digits = ""
            for j in range(i, min(len(self.groups), i + LONGEST)):
                digits += text[slice(*self.groups[j])]
                if len(digits) > 19:
                    break
                if len(digits) >= 4:
                    self.spans.append((i, j + 1))
                    features.append(self._features(text, i, j + 1, digits) + (cues if i == 0 else [False] * 3))
        self.features = np.array(features, float).reshape(len(self.spans), -1)

    def _features(self, text: str, i: int, j: int, digits: str) -> list[bool]:
        sizes = [b - a for a, b in self.groups[i:j]]
        between = {text[a:b] for (_, a), (b, _) in zip(self.groups[i : j - 1], self.groups[i + 1 : j], strict=True)}
        n = len(digits)
        return [
            True,
            *(len(sizes) == k for k in range(1, 6)),
            *(low <= n <= high for low, high in ((4, 7), (8, 9), (10, 11), (12, 13), (14, 15), (16, 16), (17, 19))),
            n >= 16 and luhn(digits),
            len(sizes) > 1 and set(sizes) == {4},
            sizes[-2:] == [3, 4],
            sizes[-3:] == [3, 3, 4],
            between == {"."},
            max(sizes) <= 3,
            bool(between) and between <= {" ", "-"},
            any("(" in b or ")" in b for b in between),
            i > 0,
            j < len(self.groups),
        ]


def _gathered(run: Run, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Each span's probability under each kind, and the log of the total weight of all labellings."""
    scores, n = run.features @ weights, len(run.groups)
    before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    before[0] = after[n] = 0
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    starting: list[list[int]] = [[] for _ in range(n + 1)]
    for s, (i, j) in enumerate(run.spans):
        ending[j].append(s)
        starting[i].append(s)
    whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
    for j in range(1, n + 1):
        before[j] = np.logaddexp.reduce([before[j - 1], *(before[run.spans[s][0]] + whole[s] for s in ending[j])])
    for i in range(n - 1, -1, -1):
        after[i] = np.logaddexp.reduce([after[i + 1], *(after[run.spans[s][1]] + whole[s] for s in starting[i])])
    ends = np.array(run.spans, int).reshape(-1, 2)
    return np.exp(before[ends[:, 0], None] + scores + after[ends[:, 1], None] - before[n]), before[n]


def decode(run: Run, weights: np.ndarray, text: str) -> list[tuple[int, int, int]]:
    """The best labelling: ``(kind, start, end)`` of its spans, with a plus sign before them."""
    scores = run.features @ weights
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)]
    ending: dict[int, list[int]] = {}
    for s, (_, j) in enumerate(run.spans):
        ending.setdefault(j, []).append(s)
    for j in range(1, len(run.groups) + 1):
        choices = [(best[j - 1][0], -1, 0)]
        choices += [(best[run.spans[s][0]][0] + scores[s].max(), s, int(scores[s].argmax())) for s in ending.get(j, [])]
        best.append(max(choices))
    found, j = [], len(run.groups)
    while j:
        _, s, kind = best[j]
        if s >= 0:
            i = run.spans[s][0]
            found.append((kind + 1, run.groups[i][0], run.groups[j - 1][1]))
            j = i
        else:
            j -= 1
    return [(kind, start - (start > 0 and text[start - 1] == "+"), end) for kind, start, end in found]


def fit(runs: list[tuple[Run, dict[tuple[int, int], int]]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights (a column for IP address, card and phone) that make the given spans most likely."""
    weights = np.zeros((runs[0][0].features.shape[1], len(KINDS) - 1))
    weights[0] = -2
    seen = np.full_like(weights, 1e-6)
    given = np.zeros_like(weights)
    for run, spans in runs:
        for place, kind in spans.items():
            given[:, kind - 1] += run.features[run.spans.index(place)]
    for _ in range(steps):
        expected = sum(run.features.T @ _gathered(run, weights)[0] for run, _ in runs)
        slope = (given - expected) / len(runs) - decay * weights
        seen += slope**2
        weights = weights + rate * slope / np.sqrt(seen)
    return weights


def _free_runs(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Runs of digit groups outside the pattern finds; a find inside a run leaves what is on either side."""
    spans = sorted((start, end) for _, start, end, _ in taken)
    at = 0
    for m in _RUN.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if at == len(spans) or spans[at][0] >= m.end():
            yield m.span()
            continue
        free: list[tuple[int, int]] = []
        for group in _GROUP.finditer(text, *m.span()):
            while at < len(spans) and spans[at][1] <= group.start():
                at += 1
            if at == len(spans) or spans[at][0] >= group.end():
                free.append(group.span())
            elif free:
                yield free[0][0], free[-1][1]
                free = []
        if free:
            yield free[0][0], free[-1][1]


def _given(snippet: str) -> tuple[Run, dict[tuple[int, int], int]]:
    """The last run of digits of a text, and the kinds of its spans that patterns find."""
    *_, m = _RUN.finditer(snippet)
    run = Run(snippet, *m.span())
    firsts = {a: i for i, (a, _) in enumerate(run.groups)}
    lasts = {b: i + 1 for i, (_, b) in enumerate(run.groups)}
    given = {}
    for kind, start, end, _ in pattern_spans(snippet):
        place = (firsts.get(start + (snippet[start] == "+")), lasts.get(end))
        if kind and place in run.spans:
            given[place] = kind
    return run, given


def _drawn(runs: Iterable[str], size: int) -> list[str]:
    """The ``size`` different runs with the smallest checksums: the same draw whether made in parts or at once."""
    return heapq.nsmallest(size, set(runs), key=lambda run: (zlib.crc32(run.encode("utf-8", "replace")), run))


def fit_on_patterns(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """Weights learned from the pattern finds in ``docs``; None without any find.

    All texts are searched.  At most ``FITTED_RUNS`` different runs of digits with
    a find are learned from, and as many without, chosen by a checksum.
    """
    size = FITTED_RUNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[bool, set[str]] = {True: set(), False: set()}
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for m in _RUN.finditer(value):
                    if m.end() - m.start() <= 200 and sum(map(str.isdigit, m[0])) >= 4:
                        snippet = value[max(0, m.start() - 12) : m.end()]
                        some = drawn[any(kind for kind, *_ in pattern_spans(snippet)) and bool(_given(snippet)[1])]
                        some.add(snippet)
                        if len(some) > 4 * size:
                            some.intersection_update(_drawn(some, size))
        rows = [(snippet, found) for found, some in drawn.items() for snippet in _drawn(some, size)]
        columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["run", "found"])

    texts = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    order = F.crc32(F.col("run").cast("binary"))
    rows = stored(texts.mapInArrow(run, "run string, found boolean").distinct(), "digit-runs")
    draws = [rows.where(some).orderBy(order, "run").limit(size).collect() for some in ("found", "not found")]
    runs = [_given(row["run"]) for draw in draws for row in draw]
    return fit([(some, given) for some, given in runs if some.spans]) if any(given for _, given in runs) else None


def personal_spans(text: str | None, weights: np.ndarray | None) -> list[Span]:
    """``(kind, start, end, by_pattern)`` of all personal data in a text, by kind and start."""
    found = pattern_spans(text or "")
    if text and weights is not None:
        added = []
        for start, end in _free_runs(text, found):
            if end - start >= 8:
                added += [(*span, False) for span in decode(Run(text, start, end), weights, text)]
        found = sorted(found + added)
    return found


SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def find_personal_data(docs: DataFrame, weights: np.ndarray | None, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``, the spans of personal data in ``text`` by kind and start.

    Positions count characters.  Null texts have no spans.  ``weights`` come from
    :func:`fit_on_patterns`; with None only the patterns are used.  A column of
    ``docs`` named ``personal`` is replaced.
    """
    docs = docs.drop("personal")
    at, schema = docs.columns.index(text), StructType.fromDDL(f"personal {SPANS}")
    kind = to_arrow_schema(schema).field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in personal_spans(x.as_py(), weights)]
                for x in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "personal"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *schema.fields]))


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in sorted((a, -b, k) for k, a, b, _ in spans):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind].upper()}>"]
        end = max(end, -stop)
    return "".join([*out, text[end:]]) if spans else text


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders such as ``<EMAIL>``."""
    weights, at = fit_on_patterns(docs, text), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redacted(x, personal_spans(x, weights)) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.names[at], pa.array(texts, batch.column(at).type))

    return docs.mapInArrow(run, docs.schema)
