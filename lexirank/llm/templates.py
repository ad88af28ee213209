"""Benchmark decontamination through question templates.

A benchmark question leaks into a corpus verbatim, or with its numbers, names
and units exchanged.  Both texts are therefore reduced to templates: numbers,
names inside a sentence and units after a number become typed placeholders, and
everything else is lower-cased words.  Windows of eight template words are hashed
and joined.  Windows with names are joined by their plain words as well, since a
copy may have other capitals.  Within each occurrence the exchanged values must be consistent: one
value of the question always stands for the same value in the document, as it
does in a re-parameterised question and not in unrelated text.

An item is found by the share of its windows that occur, or by one passage of a
fixed number of words, so part of a long question is found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Words in a row that are a find by themselves: with consistent values, and unchanged where the values around contradict.
PASSAGE, UNCHANGED_PASSAGE = 13, 16
#: Most benchmark windows that are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs ms "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres "
    "seconds minutes hours days weeks months years percent dollars euros cents degrees"
).split()
#: Marks put before a name and a unit; control characters that texts don't use in words.
_NAME, _UNIT = "\x01", "\x02"
#: Line breaks and several spaces count as one space.
_SPACE = r"[\s\p{Z}]"


def template_words(text: Column) -> Column:
    """Words of a text, lower-cased; names and units carry their mark, numbers start with a digit."""
    plain = F.translate(F.coalesce(text, F.lit("")), _NAME + _UNIT, "  ")
    units = F.regexp_replace(plain, rf"([0-9]{_SPACE}*+)(?=(?i:{'|'.join(UNITS)})\b)", f"$1{_UNIT}")
    names = F.regexp_replace(units, rf"([\p{{Ll}}\p{{N}},;]{_SPACE}++)(?=\p{{Lu}})", f"$1{_NAME}")
    return F.regexp_extract_all(F.lower(names), F.lit(r"[0-9]+(?:[.,][0-9]+)*|[\x01\x02]?[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _is_slot(word: Column) -> Column:
    """Marks and digits sort before ``:``, all letters after it."""
    return word < ":"


def _coded(word: Column) -> Column:
    """``(code, bare, slot)``: the word's hash as typed, a name's hash as a plain word, and an exchanged value."""
    kind = F.when(word >= "0", "0").when(word < _UNIT, _NAME).otherwise(_UNIT)
    bare = F.when(word < _UNIT, F.xxhash64(F.substring(word, 2, 1 << 30)))
    row = lambda code, bare, slot: F.struct(code.alias("code"), bare.alias("bare"), slot.alias("slot"))
    plain = row(F.xxhash64(word), F.lit(None).cast("long"), F.lit(None).cast("string"))
    return F.when(_is_slot(word), row(F.xxhash64(kind), bare, word)).otherwise(plain)


def _windows(texts: DataFrame, key: str, window: int) -> DataFrame:
    """``(key, at, template, slots)``: the hash of every window, and its exchanged values (null for other words).

    A window with names has a second row, in which they are plain words.

    Windows are the words zipped with themselves, shifted by one word each, so
    a text costs time in proportion to its length.
    """
    words = texts.select(key, F.transform(template_words(F.col("text")), _coded).alias("words"))
    n = F.greatest(F.size("words") - (window - 1), F.lit(0))
    shifted = F.arrays_zip(*(F.slice("words", i + 1, n).alias(f"w{i}") for i in range(window)))
    code, bare, slot = ([F.col(f"w.w{i}.{field}") for i in range(window)] for field in ("code", "bare", "slot"))
    row = lambda codes, slots: F.struct(F.xxhash64(*codes).alias("template"), F.array(*slots).alias("slots"))
    typed = row(code, slot)
    plain = row(map(F.coalesce, bare, code), (F.when(b.isNull(), s) for b, s in zip(bare, slot, strict=True)))
    rows = F.when(F.coalesce(*bare).isNotNull(), F.array(typed, plain)).otherwise(F.array(typed))
    return words.select(key, F.posexplode(shifted).alias("at", "w")).select(key, "at", F.inline(rows))


def _covers(places: Column, words: int, window: int) -> Column:
    """Whether sorted window places hold a run of neighbours that spans so many words."""
    more = max(0, words - window)
    n = F.greatest(F.size(places) - more, F.lit(0))
    ends = F.arrays_zip(F.slice(places, 1, n).alias("first"), F.slice(places, more + 1, n).alias("last"))
    return F.exists(ends, lambda run: run["last"] - run["first"] == more)


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_share: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, windows, share, exchanged)`` for each benchmark item found in a document.

    ``benchmark`` has columns ``item_id`` and ``text``.  An item is found where
    at least ``min_share`` of its windows occur in the document with consistent
    values, or a passage of ``PASSAGE`` words does, whatever the item's length.
    Windows of mostly exchanged values make no passage, as any list of numbers
    would.  ``exchanged`` tells that some value differs from the benchmark's.
    Items and documents with fewer than ``window`` words, null texts included,
    are never found.  Rows that share an id count as one document.
    """
    items = _windows(benchmark.select("item_id", "text"), "item_id", window).distinct()
    items = items.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    met = _windows(rows, "doc_id", window).join(items, "template")
    # Windows of one occurrence lie equally far from the item's own.
    occurrence = ["doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")]
    values = F.arrays_zip(F.array_compact("item_slots").alias("item"), F.array_compact("slots").alias("doc"))
    same = F.col("item_slots") == F.col("slots")
    telling = same | (F.size(F.array_compact("slots")) <= window // 2)
    where = lambda which: F.sort_array(F.collect_set(F.when(which, F.col("item_at"))))
    found = met.groupBy(*occurrence).agg(
        where(F.lit(True)).alias("places"),
        where(telling).alias("telling"),
        where(same).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(values))).alias("values"),
    )
    originals = F.array_distinct(F.transform("values", lambda v: v["item"]))
    consistent = F.size(originals) == F.size("values")
    passage = F.when(consistent, _covers(F.col("telling"), PASSAGE, window)).otherwise(
        _covers(F.col("same"), UNCHANGED_PASSAGE, window)
    )
    exchanged = consistent & F.exists("values", lambda v: v["item"] != v["doc"])
    kept = found.select(
        "doc_id",
        "item_id",
        F.when(consistent, F.col("places")).otherwise(F.col("same")).alias("places"),
        exchanged.alias("exchanged"),
        consistent.alias("consistent"),
        passage.alias("passage"),
    ).where("consistent or passage")
    places = kept.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"),
        F.min("exchanged").alias("exchanged"),
        F.max("passage").alias("passage"),
    )
    sizes = benchmark.groupBy("item_id").agg(F.max(F.size(template_words(F.col("text"))) - (window - 1)).alias("of"))
    return (
        places.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_WINDOWS else sizes, "item_id")
        .withColumn("share", F.col("windows") / F.col("of"))
        .where((F.col("share") >= min_share) | F.col("passage"))
        .select("doc_id", "item_id", "windows", "share", "exchanged")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = contaminated_documents(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
