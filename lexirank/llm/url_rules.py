"""Allow and block rules for URLs, applied by a sorted sweep over prefix intervals.

A rule names a host and a path prefix.  It fits that host and its subdomains, for
paths that start with the prefix.  As keys ``(reversed host, path)`` sort, all
paths with a prefix lie in one interval, and the intervals of a host's rules
nest.  Every URL is placed under its own host and each parent domain that has
rules, then one sweep per host walks rules and URLs in key order: an interval's start pushes its
rule on a stack, its end pops it, and a URL meets the rule on top, the longest
that fits.

The stack needs no code of its own.  Its height is a running sum of starts and
ends, and its top is the last rule started at that height.

A host with very many URLs is not one task's work: they are dealt over as many
sweeps as their number asks for, and each sweep sees all of the host's rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About how many URLs of a domain go through one sweep.
SWEPT_TOGETHER = 1_000_000
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _sweep(points: DataFrame, rules: DataFrame, swept_together: int) -> DataFrame:
    """``points`` (domain, host, path) with the longest rule of that domain that fits the path."""
    sizes = points.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / swept_together).cast("int").alias("lanes"))
    lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    ruled = rules.join(sizes, "domain").select("domain", lanes.alias("lane"), F.encode("prefix", "utf-8").alias("key"), "rule")
    none = F.lit(None)
    # A byte that UTF-8 never holds ends an interval after every path with its prefix.
    ends = ruled.select("domain", "lane", F.expr("key || X'FF'").alias("key"), none.cast(ruled.schema["rule"].dataType).alias("rule"))
    events = (
        ruled.withColumn("step", F.lit(1))
        .union(ends.withColumn("step", F.lit(-1)))
        .select("*", none.cast("string").alias("host"), none.cast("string").alias("path"))
    )
    urls = points.join(sizes, "domain").select(
        "domain",
        F.pmod(F.xxhash64("host", "path"), F.col("lanes")).cast("int").alias("lane"),
        F.encode("path", "utf-8").alias("key"),
        none.cast(ruled.schema["rule"].dataType).alias("rule"),
        F.lit(0).alias("step"),
        "host",
        "path",
    )
    # Starts come before the URLs at the same key.
    sweep = Window.partitionBy("domain", "lane").orderBy("key", F.desc("step"))
    at_height = Window.partitionBy("domain", "lane", "height").orderBy("key", F.desc("step"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    return (
        events.unionByName(urls)
        .withColumn("height", F.sum("step").over(sweep.rowsBetween(*so_far)))
        .withColumn("top", F.last("rule", ignorenulls=True).over(at_height.rowsBetween(*so_far)))
        .where("step = 0 and height > 0")
        .select("host", "path", "top")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    page_id: str = "page_id",
    url: str = "url",
    swept_together: int = SWEPT_TOGETHER,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, a row for each row of ``pages``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``.  Of the rules that
    fit a URL the longest (host and path together) wins; ``rule`` shows it as
    host and path.  Where none fits, ``rule`` is null and ``verdict`` is
    ``default``.  A null URL, or one without ``://``, has an empty host and path.
    A rule given twice with different verdicts takes the alphabetically last.
    Rules with a null host or path never fit.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict")
    reversed_host = lambda labels: F.array_join(F.reverse(labels), ".")
    keyed = rules.select(reversed_host(F.split("host", r"\.")).alias("domain"), F.col("path").alias("prefix"), rule.alias("rule"))
    # No rule fits under a longer domain than the longest that has rules.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0

    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1))))
    points = judged.select("host", "path").distinct().select(
        F.explode(F.transform(depths, lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("domain"), "host", "path"
    ).join(keyed.select("domain").distinct(), "domain", "left_semi")
    best = _sweep(points, keyed, swept_together).groupBy("host", "path").agg(F.max("top").alias("top"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
