"""Conversations rebuilt from the quotations in their messages.

Messages in mailing lists, forums and long chats repeat what they answer behind
``>`` marks, nested once more with every reply.  Each quoted line is normalised
and hashed, and joined to the first message of the same list or channel that
wrote the line itself.  The message that most of the least nested lines lead to
is the one answered.  Following answers upwards gives each message's thread and
depth, and the messages are returned without quotations, in reply order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stored
from lexirank.operators.ranking import number_rows

_MARKS = r"^((?:\s*>)+)"
#: The line that mail programs put before a quotation.
_ATTRIBUTION = r"(?i)^\s*on .*wrote:\s*$"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _own_lines(lines: Column) -> Column:
    """Lines without quotations and the attributions before them."""

    def own(line: Column, at: Column) -> Column:
        before_quote = F.coalesce(F.get(lines, at + 1).rlike(_MARKS), F.lit(False))
        return ~line.rlike(_MARKS) & ~(line.rlike(_ATTRIBUTION) & before_quote)

    return F.filter(lines, own)


def _passage(line: Column) -> Column:
    """Letters and digits of a line, lower-cased, single-spaced and without quotation marks."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def _answered(messages: DataFrame) -> DataFrame:
    """``(channel, message, parent, quoted, linked)`` for messages with quotations."""
    lines = messages.select("channel", "message", _lines(F.col("text")).alias("lines"))
    own = lines.select("channel", "message", F.explode(_own_lines(F.col("lines"))).alias("line"))
    written = own.select("channel", F.xxhash64(_passage(F.col("line"))).alias("passage"), "message")
    origins = written.groupBy("channel", "passage").agg(F.min("message").alias("origin"))

    quoted = lines.select("channel", "message", F.explode(F.filter("lines", lambda x: x.rlike(_MARKS))).alias("line"))
    passages = quoted.select("channel", "message", _level(F.col("line")).alias("level"), _passage(F.col("line")).alias("words"))
    passages = passages.where("words != ''").select("*", F.xxhash64("words").alias("passage"))
    linked = passages.join(origins, ["channel", "passage"], "left").withColumn(
        "origin", F.when(F.col("origin") < F.col("message"), F.col("origin"))
    )
    votes = linked.groupBy("channel", "message", "origin").agg(
        F.min("level").alias("level"), F.sum(F.length("words")).alias("chars"), F.count("*").alias("n")
    )
    # Null where no quoted line was found: structs with a null origin are left out.
    vote = F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), "chars", "origin"))
    return votes.groupBy("channel", "message").agg(
        F.max(vote)["origin"].alias("parent"),
        F.sum("n").alias("quoted"),
        F.coalesce(F.sum(F.when(F.col("origin").isNotNull(), F.col("n"))), F.lit(0)).alias("linked"),
    )


def _threads(answered: DataFrame) -> DataFrame:
    """``(channel, message, root, depth)`` of answering messages; each step doubles the distance followed."""
    up = stored(answered.where("parent is not null").selectExpr("channel", "message", "parent AS root", "1 AS depth"), "replies")
    while True:
        above = up.selectExpr("channel", "message AS root", "root AS top", "depth AS more")
        further = up.join(above, ["channel", "root"], "left").select(
            "channel",
            "message",
            F.coalesce("top", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("more").isNotNull().alias("moved"),
        )
        further = stored(further, "replies")
        up = further.drop("moved")
        if further.where("moved").isEmpty():
            return up


def link_quotations(messages: DataFrame, channel: str = "conv_id", message: str = "turn", text: str = "text") -> DataFrame:
    """Every message without its quotations, placed in the thread of replies that it belongs to.

    ``message`` numbers the messages of a ``channel`` in the order they were
    sent.  Adds to the channel and message columns: ``parent`` (the message
    answered, or null), ``root`` (the thread's first message), ``depth``
    (answers up to the root), ``position`` (from 1 in each thread, by depth and
    then by order), ``quoted`` and ``linked`` (quoted lines, and those whose
    origin was found) and ``body`` (the text without quotations and blank ends).

    Messages with null or empty texts, or without quotations, start a thread.
    Rows that repeat a message all get its place in the thread.  Rows with a
    null channel or number have no place in a channel's order, so each is
    returned as the start of a thread with null ``root`` and ``position``.
    """
    rows = messages.select(F.col(channel).alias("channel"), F.col(message).alias("message"), F.col(text).alias("text"))
    placed = rows.where("channel is not null and message is not null")
    answered = stored(_answered(placed), "answered")
    known = placed.select("channel", "message").distinct().join(_threads(answered), ["channel", "message"], "left")
    known = known.join(answered, ["channel", "message"], "left").select(
        "channel",
        "message",
        "parent",
        F.coalesce("root", "message").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("quoted", F.lit(0)).alias("quoted"),
        F.coalesce("linked", F.lit(0)).alias("linked"),
    )
    order = [F.col(c) for c in ("channel", "root", "depth", "message")]
    ranked = stored(number_rows(known, order, "rank"), "threads")
    first = ranked.groupBy("channel", "root").agg(F.min("rank").alias("first"))
    places = ranked.join(first, ["channel", "root"]).withColumn("position", F.col("rank") - F.col("first") + 1)

    body = F.btrim(F.array_join(_own_lines(_lines(F.col("text"))), "\n"), F.lit(" \t\r\n"))
    return rows.join(places, ["channel", "message"], "left").select(
        F.col("channel").alias(channel),
        F.col("message").alias(message),
        "parent",
        "root",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "position",
        F.coalesce("quoted", F.lit(0)).alias("quoted"),
        F.coalesce("linked", F.lit(0)).alias("linked"),
        body.alias("body"),
    )
