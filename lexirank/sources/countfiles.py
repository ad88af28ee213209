"""Count files: text lines ``word-doc<TAB>cnt`` written by an earlier counting run.

Parsing rules for one line:

* trim surrounding white space; a blank line is skipped;
* the key ends at the first tab, or at the first white space if there is no tab
  (so a document name may contain spaces when a tab follows it);
* the count is the next white-space-delimited field, 0 if there is none; any
  later fields are ignored;
* the word is the key before its first hyphen, the document everything after
  it (document names may contain hyphens).

A line is malformed when its key has no hyphen, its document is empty, or its
count is not a 64-bit integer.  Negative counts and counts above 2**31 are
valid.

All parsing is built-in Spark SQL; reading is Spark's text source, so large
count files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.sources.files import split_paths
from lexirank.sources.textlines import numbered_lines

PROBLEMS = ("blank", "no_hyphen", "empty_doc", "bad_count")
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def parse_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed columns ``word, doc, cnt, problem`` to a DataFrame of lines.

    ``problem`` is null for a valid line, else the first that applies of
    ``blank``, ``no_hyphen``, ``empty_doc`` and ``bad_count``.
    """
    t = F.col("__t")
    has_tab = F.instr(t, "\t") > 0
    key = F.when(has_tab, F.substring_index(t, "\t", 1)).otherwise(F.regexp_extract(t, "^(\\S+)", 1))
    rest = F.when(has_tab, F.regexp_extract(t, "(?s)^[^\\t]*\\t(.*)$", 1)).otherwise(
        F.regexp_extract(t, "(?s)^\\S+\\s+(.*)$", 1)
    )
    field = F.col("__field")
    hyphen = F.instr(F.col("__key"), "-")
    parsed_cnt = F.when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))
    doc = F.when(hyphen > 0, F.expr("substr(__key, instr(__key, '-') + 1)"))
    problem = (
        F.when(t == "", F.lit("blank"))
        .when(hyphen == 0, F.lit("no_hyphen"))
        .when(doc == "", F.lit("empty_doc"))
        .when((field != "") & parsed_cnt.isNull(), F.lit("bad_count"))
    )
    parsed = F.struct(
        F.when(hyphen > 0, F.substring_index(F.col("__key"), "-", 1)).alias("word"),
        doc.alias("doc"),
        F.when(field == "", F.lit(0).cast("long")).otherwise(parsed_cnt).alias("cnt"),
        problem.alias("problem"),
    )
    # Inlined from an array of one row, so that a filter on a parsed column stays above the
    # parsing; pushed below it, the filter would parse each line again dozens of times.
    return (
        lines.withColumn("__t", F.regexp_replace(F.col(line), "^\\s+|\\s+$", ""))
        .withColumn("__key", key)
        .withColumn("__field", F.regexp_extract(rest, "^\\s*(\\S+)", 1))
        .select(*lines.columns, F.inline(F.array(parsed)))
    )


def valid_counts(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """``(word, doc, cnt)`` of the valid lines; blank lines are skipped.

    With ``strict`` the job fails on the first malformed line it meets.
    """
    kept = parsed.filter(F.col("problem").isNull() | (F.col("problem") != "blank"))
    if strict:
        fail = F.raise_error(F.concat(F.lit("malformed count line ("), F.col("problem"), F.lit("): "), F.col("line")))
        cnt = F.when(F.col("problem").isNull(), F.col("cnt")).otherwise(fail.cast("long"))
        return kept.select("word", "doc", cnt.alias("cnt"))
    return kept.filter(F.col("problem").isNull()).select("word", "doc", "cnt")


def malformed_lines(parsed: DataFrame, include_blank: bool = False) -> DataFrame:
    bad = F.col("problem").isNotNull()
    if not include_blank:
        bad = bad & (F.col("problem") != "blank")
    return parsed.filter(bad)


def read_counts(
    spark: SparkSession,
    paths: str | Iterable[str],
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse count files into ``(word, doc, cnt)``, keeping duplicate keys.

    ``quarantine``: when given, the malformed lines are first written there as
    Parquet ``(path, line_no, line, problem)``, ``line_no`` being the 0-based
    line number in its file.  ``strict``: fail on the first malformed line.
    """
    plist = split_paths(paths)
    if not plist:
        raise ValueError("no count file paths given")
    if quarantine:
        write_quarantine(spark, plist, quarantine)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(plist)
        .select(F.col("value").alias("line"))
        .filter(~_hidden_file())
    )
    return valid_counts(parse_counts(lines), strict=strict)


def _hidden_file() -> Column:
    name = F.col("_metadata.file_name")
    return name.startswith("_") | name.startswith(".")


def write_quarantine(spark: SparkSession, paths: list[str], output: str) -> None:
    """Write the malformed lines of count files with their file and line number."""
    lines = numbered_lines(spark, paths, keep=lambda df: malformed_lines(parse_counts(df)).select(*df.columns, "problem"))
    lines.select("path", "line_no", "line", "problem").write.mode("errorifexists").parquet(output)


def check_doc_names(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Fail the job on a document name that text output cannot hold.

    Empty names, and names with a tab, CR or LF, would make the written line
    unreadable, so they raise instead of being written.
    """
    bad = F.col(doc).isNull() | (F.col(doc) == "") | F.col(doc).rlike("[\\t\\r\\n]")
    checked = F.when(bad, F.raise_error(F.concat(F.lit("document name cannot be written: "), F.col(doc))))
    return df.withColumn(doc, F.coalesce(checked.cast("string"), F.col(doc)))


def count_line(word: str = "word", doc: str = "doc", cnt: str = "cnt") -> Column:
    """The text line ``word-doc<TAB>cnt``."""
    return F.concat(F.col(word), F.lit("-"), F.col(doc), F.lit("\t"), F.col(cnt).cast("string"))


def write_counts(counts: DataFrame, output: str) -> None:
    """Write counts as ``word-doc<TAB>cnt`` text lines in (word, doc) order.

    The output is range-partitioned, so part files read in name order are in
    key order.  An existing output path is an error.
    """
    checked = check_doc_names(counts.select("word", "doc", "cnt"))
    checked.orderBy("word", "doc").select(count_line().alias("value")).write.mode("errorifexists").text(output)


def key_conflicts(lines: DataFrame) -> DataFrame:
    """Keys whose valid lines disagree across files: ``(word, doc, files, counts, min_cnt, max_cnt)``.

    ``lines`` is ``(path, line)``.  ``files`` is the number of files holding the
    key, ``counts`` the number of distinct counts among its lines.  Only keys
    with more than one distinct count are returned: merging runs would sum
    them, so these are the keys to check when runs are suspected to overlap.
    Partial aggregation folds each key inside a task before the shuffle.
    """
    valid = parse_counts(lines).filter(F.col("problem").isNull())
    per_key = valid.groupBy("word", "doc").agg(
        F.count_distinct("path").alias("files"),
        F.count_distinct("cnt").alias("counts"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
    )
    return per_key.filter(F.col("counts") > 1).select(
        "word",
        "doc",
        F.col("files").cast("long"),
        F.col("counts").cast("long"),
        "min_cnt",
        "max_cnt",
    )


def run_of(path: Column) -> Column:
    """The run a count file belongs to: its folder (the path up to the last ``/``)."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def run_key_summary(lines: DataFrame) -> DataFrame:
    """Per run folder: keys counted, their total count, and keys other runs also counted.

    ``lines`` is ``(path, line)``.  Columns: ``run, keys, total, shared_keys``.
    Each (run, key) is folded before the shuffle, the number of runs per key is
    counted once per key, and the per-run sums are partial aggregates, so no
    run or key is gathered whole and no pairs of runs are formed.
    """
    valid = parse_counts(lines).filter(F.col("problem").isNull())
    per_run_key = valid.groupBy(run_of(F.col("path")).alias("run"), "word", "doc").agg(F.sum("cnt").alias("cnt"))
    runs_per_key = per_run_key.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("runs"))
    joined = per_run_key.join(runs_per_key, ["word", "doc"])
    return joined.groupBy("run").agg(
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.sum("cnt").cast("long").alias("total"),
        F.count_if(F.col("runs") > 1).cast("long").alias("shared_keys"),
    )
