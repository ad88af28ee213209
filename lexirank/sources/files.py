"""Text files as a corpus.

Two ways in:

* :func:`read_corpus` reads folders of text files with Spark's text source:
  one row per line, tagged with the file's base name as the document.  The
  text source already splits on LF, CR and CRLF, gunzips ``.gz`` files and
  splits large files across tasks, so this is the path for indexing.
* :func:`line_offsets` works on whole files held as rows ``(path, content)``
  (a table of files, or Spark's ``binaryFile`` source) and also gives each
  line's byte offset in its file.  A file is one row here, so this is for
  positional indexes and audits rather than bulk indexing.

Files whose base name starts with ``_`` or ``.`` (job markers, checksums) are
never read as text.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# A line with its terminator (LF, CR or CRLF), or a final line without one.
LINE_PATTERN = "[^\\r\\n]*(?:\\r\\n|\\r|\\n)|[^\\r\\n]+"
LINE_END_PATTERN = "\\r\\n|\\r|\\n"
# The UTF-8 byte-order mark, as its three bytes read one byte per character.
BOM_AS_LATIN1 = "\u00ef\u00bb\u00bf"


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Split a comma-separated path list; commas inside ``{...}`` globs stay."""
    if not isinstance(paths, str):
        out: list[str] = []
        for p in paths:
            out.extend(split_paths(p))
        return out
    parts, depth, current = [], 0, []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(0, depth - 1)
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p for p in (s.strip() for s in parts) if p]


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def is_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def _decoded_file_name() -> Column:
    # Spark reports file names URL-encoded ("my file" as "my%20file") but keeps
    # "+" literal, which url_decode would turn into a space.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_corpus(spark: SparkSession, paths: str | Iterable[str], with_path: bool = False) -> DataFrame:
    """Read text files as ``(doc, text)`` lines; ``doc`` is the file's base name.

    ``paths`` is a comma-separated list (or an iterable) of files, folders or
    globs.  Folders are read recursively, ``key=value`` folder names included
    (no partition columns are inferred).  Invalid UTF-8 becomes U+FFFD and a
    byte-order mark at the start of a file is dropped.  Files with the same base
    name in different folders are one document.
    """
    plist = split_paths(paths)
    if not plist:
        raise ValueError("no input paths given")
    raw = spark.read.option("recursiveFileLookup", "true").text(plist)
    return corpus_lines(raw, with_path)


def corpus_lines(raw: DataFrame, with_path: bool = False) -> DataFrame:
    """``(doc, text)`` from the rows of Spark's text source (batch or streaming)."""
    doc = _decoded_file_name()
    # The text source drops a byte-order mark at the start of a file itself.
    text = F.make_valid_utf8(F.col("value"))
    cols = [doc.alias("doc"), text.alias("text")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("path"))
    return raw.select(*cols).filter(~is_hidden(F.col("doc")))


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip data (all members of a multi-member file)."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


@F.pandas_udf(BinaryType())
def gunzip_if_whole(content: pd.Series) -> pd.Series:
    """Like :func:`gunzip`, with null for damaged data."""

    def unpacked(data: bytes | None) -> bytes | None:
        try:
            return None if data is None else gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None

    return content.map(unpacked)


def visible_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """``(path, doc, data)`` for files whose base name is not hidden; ``.gz`` data gunzipped.

    Only the compressed rows pass through Python; the rest stay in the JVM.
    """
    named = files.select(F.col(path).alias("path"), F.col(content).alias("data")).withColumn(
        "doc", base_name("path")
    )
    visible = named.filter(~is_hidden(F.col("doc")))
    gz = F.col("doc").endswith(".gz")
    plain = visible.filter(~gz)
    packed = visible.filter(gz).withColumn("data", gunzip("data"))
    return plain.unionByName(packed).select("path", "doc", "data")


def _bytes_as_chars(data: Column) -> Column:
    # ISO-8859-1 maps each byte to one character, so string lengths are byte counts.
    return F.decode(data, "ISO-8859-1")


def _line_text(raw_line: Column) -> Column:
    """A raw line (one character per byte, terminator included) as UTF-8 text."""
    body = F.regexp_replace(raw_line, "(?:\\r\\n|\\r|\\n)$", "")
    return F.make_valid_utf8(F.encode(body, "ISO-8859-1").cast("string"))


def line_offsets(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Lines of whole files: ``(path, doc, byte_offset, text)``.

    LF, CR and CRLF end a line; an empty line between two ends is a row; a
    final end adds none.  ``byte_offset`` is the position of the line's first
    byte in the (decompressed) file, counting a byte-order mark and invalid
    bytes; the text drops a leading byte-order mark and decodes invalid UTF-8
    as U+FFFD.
    """
    vis = visible_files(files, path, content)
    segs = vis.select(
        "path",
        "doc",
        F.posexplode(F.regexp_extract_all(_bytes_as_chars(F.col("data")), F.lit(LINE_PATTERN), 0)).alias(
            "i", "raw"
        ),
    )
    before = Window.partitionBy("path").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("raw")).over(before), F.lit(0)).cast("long")
    raw = F.when(F.col("i") == 0, F.regexp_replace("raw", "^" + BOM_AS_LATIN1, "")).otherwise(F.col("raw"))
    return segs.select("path", "doc", offset.alias("byte_offset"), _line_text(raw).alias("text"))


def validate_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Audit files before indexing, one row per file.

    Columns: path, doc (base name), hidden, compressed (``.gz`` and not hidden),
    bytes (after decompression), lines (0 for hidden files), invalid_utf8 (the
    decompressed bytes are not valid UTF-8) and shared_name (another visible
    file has the same base name).  A ``.gz`` file that cannot be decompressed has
    null bytes and lines, and counts as invalid.
    """
    named = files.select(F.col(path).alias("path"), F.col(content).alias("raw")).withColumn(
        "doc", base_name("path")
    )
    hidden = is_hidden(F.col("doc"))
    named = named.withColumn("hidden", hidden).withColumn(
        "compressed", ~F.col("hidden") & F.col("doc").endswith(".gz")
    )
    plain = named.filter(~F.col("compressed")).withColumn("data", F.col("raw"))
    packed = named.filter(F.col("compressed")).withColumn("data", gunzip_if_whole("raw"))
    data = plain.unionByName(packed).drop("raw")

    chars = _bytes_as_chars(F.col("data"))
    ends = F.regexp_count(chars, F.lit(LINE_END_PATTERN))
    unterminated = (F.length(chars) > 0) & ~chars.rlike("[\\r\\n]$")
    lines = ends + F.when(unterminated, 1).otherwise(0)
    audited = data.select(
        "path",
        "doc",
        "hidden",
        "compressed",
        F.octet_length("data").cast("long").alias("bytes"),
        F.when(F.col("hidden"), F.lit(0)).otherwise(lines).cast("long").alias("lines"),
        F.coalesce(~F.is_valid_utf8(F.col("data").cast("string")), F.lit(True)).alias("invalid_utf8"),
    )
    # Visible files per base name: a partial aggregate, joined back on the name.
    names = audited.filter(~F.col("hidden")).groupBy("doc").agg(F.count(F.lit(1)).alias("same_name"))
    return audited.join(names, "doc", "left").select(
        "path",
        "doc",
        "hidden",
        "compressed",
        "bytes",
        "lines",
        "invalid_utf8",
        (~F.col("hidden") & (F.coalesce(F.col("same_name"), F.lit(0)) > 1)).alias("shared_name"),
    )


def read_binary_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Whole files as ``(path, content)`` rows, folders read recursively."""
    plist = split_paths(paths)
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(plist)
    # The binary source gives paths as they are (not URL-encoded).
    return raw.select("path", "content")
