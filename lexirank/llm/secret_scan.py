"""Secret scanning with a ledger of contents already scanned.

Every version of every file is addressed by the hash of its content, so a text
that stands under many paths, or comes back in a later version, is one blob.
The ledger records which blobs were scanned with which version of which rule.
A run scans only pairs that the ledger lacks: new contents with all rules, known
contents with new or changed rules.  What it scanned is appended to the ledger,
and findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm.storage import stored

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters or more.

    Raise ``version`` whenever the pattern or its limit changes.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = Rule(
    "assign",
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    group=2,
    least=6,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_RUN = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40)
RULES = (ASSIGNED, ACCESS_KEY, HEX_RUN, PRIVATE_KEY, WEB_TOKEN)


def _parts(text: Column, rule: Rule) -> Column:
    """Each match's length, that of its measured group, and the text since the match before.

    A last part holds only the text after all matches.
    """
    found, measured = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("size"),
        F.transform(measured, lambda group: F.length(group) >= rule.least).alias("counts"),
    )
    return F.when(text.rlike(rule.pattern), parts)


def _spans(parts: DataFrame) -> DataFrame:
    """``(blob, rule, spans)`` from ``(blob, rule, parts)``: start and end of matches, in characters.

    A match starts after all earlier matches and the text between them, which a
    running sum gives in time linear in the number of matches.
    """
    places = parts.select("blob", "rule", F.posexplode_outer("parts").alias("place", "part"))
    # A path may hold the same blob twice.
    places = places.repartition("blob", "rule").dropDuplicates(["blob", "rule", "place"])
    in_order = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(in_order).cast("int")
    span = F.when(F.col("part.counts"), F.struct((F.col("end") - F.col("part.size")).alias("start"), "end"))
    return places.withColumn("end", end).groupBy("blob", "rule").agg(F.sort_array(F.collect_list(span)).cast(SPANS).alias("spans"))


def scan_blobs(files: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """The rows ``(blob, rule, spans)`` that the ledger lacked, to be appended to it.

    ``files`` has columns ``path``, ``blob`` and ``text``.  With the result, the
    ledger has a row for each blob of ``files`` and rule version.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    blobs = files.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is None:
        todo = blobs.withColumn("unseen", names)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        unseen = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        todo = blobs.join(seen, "blob", "left").select("blob", "path", unseen.alias("unseen")).where("size(unseen) > 0")
    # One copy of each blob's text is scanned, where its first path has it.
    texts = files.join(todo, ["path", "blob"])
    scanned = texts.select(
        "blob",
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        F.array_contains("unseen", r.name).alias("unseen"),
                        F.when(F.array_contains("unseen", r.name), _parts(F.col("text"), r)).alias("parts"),
                    )
                    for r in rules
                )
            )
        ).alias("scan"),
    ).where("scan.unseen")
    return stored(_spans(scanned.select("blob", "scan.rule", "scan.parts")), "ledger")


def find_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    ledger: DataFrame | None = None,
    path: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """``(path, spans)`` for every row of ``docs``, and the rows to append to the ledger.

    ``spans`` is an array of ``(start, place, kind, end)`` ordered by start, then
    by the rule's place in ``rules``.  Null texts count as empty.  ``path`` may
    repeat, for a file with several versions; rows whose path is null are
    scanned like any other.
    """
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    files = docs.select(
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        blob.alias("blob"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    added = scan_blobs(files, rules, ledger)
    after = added if ledger is None else ledger.select("blob", "rule", "spans").unionByName(added)

    place = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)))
    kind = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.kind)))
    current = after.where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
    found = current.select("blob", F.explode("spans").alias("s"), place[F.col("rule")].alias("place"), kind[F.col("rule")].alias("kind"))
    by_blob = found.groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("s.start", "place", "kind", "s.end"))).alias("spans")
    )
    empty = F.array().cast(by_blob.schema["spans"].dataType)
    paths = docs.select(F.col(path).alias("path"), blob.alias("blob")).join(by_blob, "blob", "left")
    return paths.select("path", F.coalesce("spans", empty).alias("spans")), added
