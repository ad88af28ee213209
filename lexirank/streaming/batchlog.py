"""A table kept current by streaming micro-batches: one folder per batch.

``foreachBatch`` hands each micro-batch to :meth:`BatchLog.write` with its
batch id.  The rows go to ``root/batch_id=<id>/attempt-<uuid>``; an attempt
counts once Spark has written its ``_SUCCESS`` marker, and a batch that already
has a finished attempt is not written again.  Structured Streaming replays a
batch after a failure with the same id and the same input, so the table is
exactly-once without deleting anything.

Readers see the finished attempt of every batch (the first in name order if a
replay raced with a slow earlier one) with a ``batch_id`` column; the current
value of a key is its row from the highest batch (see :func:`latest_rows`).

:meth:`BatchLog.compact` folds everything up to the newest batch into a
snapshot under ``root/_snapshots/upto=<id>``; readers then take the newest
finished snapshot plus only the batches after it.  Folders are never removed.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")
_SNAPSHOT_DIR = re.compile(r"^upto=(\d+)$")


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _finished_attempt(self, batch_dir: str) -> str | None:
        fs, hpath = self._fs(batch_dir)
        if not fs.exists(hpath):
            return None
        for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            attempt = status.getPath()
            if status.isDirectory() and fs.exists(attempt.suffix("/_SUCCESS")):
                return attempt.toString()
        return None

    def batch_dir(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id:012d}")

    def is_written(self, batch_id: int) -> bool:
        """Whether a finished attempt of this batch exists."""
        return self._finished_attempt(self.batch_dir(batch_id)) is not None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows, unless this batch is already written."""
        target = self.batch_dir(batch_id)
        if self._finished_attempt(target):
            return
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            os.path.join(target, f"attempt-{uuid.uuid4().hex}")
        )

    def batches(self, after: int = -1) -> list[tuple[int, str]]:
        """``(batch_id, folder)`` of every finished batch above ``after``, in batch order.

        Batch ids come from the folder names, so only the batches above
        ``after`` (those a snapshot does not cover) are looked into.
        """
        fs, hpath = self._fs(self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            m = _BATCH_DIR.match(status.getPath().getName())
            if m and int(m.group(1)) > after:
                attempt = self._finished_attempt(status.getPath().toString())
                if attempt:
                    found.append((int(m.group(1)), attempt))
        return sorted(found)

    def _snapshot(self) -> tuple[int, str] | None:
        """``(last batch covered, folder)`` of the newest finished snapshot."""
        fs, hpath = self._fs(os.path.join(self.root, "_snapshots"))
        if not fs.exists(hpath):
            return None
        found = []
        for status in fs.listStatus(hpath):
            m = _SNAPSHOT_DIR.match(status.getPath().getName())
            if m:
                attempt = self._finished_attempt(status.getPath().toString())
                if attempt:
                    found.append((int(m.group(1)), attempt))
        return max(found) if found else None

    def read(self, upto: int | None = None) -> DataFrame:
        """All live rows with their ``batch_id``: the newest snapshot and the batches after it.

        ``upto`` stops at that batch, so a caller sees exactly the batches it listed.
        """
        snapshot = self._snapshot()
        covered = snapshot[0] if snapshot else -1
        done = [(b, path) for b, path in self.batches(after=covered) if upto is None or b <= upto]
        out_schema = StructType(list(self.schema.fields) + [StructField("batch_id", LongType(), False)])
        parts = []
        if snapshot:
            parts.append(self.spark.read.schema(out_schema).parquet(snapshot[1]))
        if done:
            rows = self.spark.read.schema(self.schema).parquet(*[path for _, path in done])
            batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)/", 1).cast("long")
            parts.append(rows.select(*self.schema.fieldNames(), batch.alias("batch_id")))
        if not parts:
            return self.spark.createDataFrame([], out_schema)
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def compact(self, current: Callable[[DataFrame], DataFrame]) -> int | None:
        """Write a snapshot of ``current(self.read())`` covering every finished batch.

        ``current`` keeps the rows that still matter (for example
        :func:`latest_rows` with the ``batch_id`` kept) and must return the
        log's columns plus ``batch_id``.  Returns the last batch covered.
        """
        snapshot = self._snapshot()
        done = self.batches(after=snapshot[0] if snapshot else -1)
        if not done:
            return snapshot[0] if snapshot else None
        last = done[-1][0]
        columns = [*self.schema.fieldNames(), "batch_id"]
        target = os.path.join(self.root, "_snapshots", f"upto={last:012d}", f"attempt-{uuid.uuid4().hex}")
        # Exactly the batches up to ``last``: one finishing meanwhile stays outside the snapshot.
        current(self.read(upto=last)).select(*columns).write.mode("errorifexists").parquet(target)
        return last


def latest_rows(log: DataFrame, keys: list[str], values: list[str], keep_batch: bool = False) -> DataFrame:
    """Each key's values from the highest batch that wrote the key.

    With ``keep_batch`` the result also has that ``batch_id`` (the form a
    snapshot stores).
    """
    fields = [*values, "batch_id"] if keep_batch else values
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in fields])
