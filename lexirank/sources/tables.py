"""Readers for a folder of Parquet tables, one file or folder per table.

``tables_dir/passages.parquet`` holds documents as rows (many per document),
``count_lines``, ``batch_counts``, ``doc_revisions`` and ``chapter_files`` the
other inputs of the index jobs.  Each reader selects only the columns its
callers use, so the scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


#: Session setting: deal scanned documents over this many partitions.  Unset, the scan's own splits are used.
INPUT_PARTITIONS = "spark.lexirank.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over as many partitions as :data:`INPUT_PARTITIONS` asks for.

    Worth its shuffle of all text only for a small table in a single row group,
    which one task would otherwise tokenize.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def passages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The passages table as a corpus: ``(doc, text)`` unless other columns are asked for."""
    return spread(read_table(spark, tables_dir, "passages", *(columns or ("doc", "text"))))


def batch_counts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_counts", *columns)


def doc_revisions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_revisions", *columns)


def count_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines", *columns)


def chapter_files(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "chapter_files", *columns)
