"""Shared test helpers: the test-data folder, DuckDB references and row comparison."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["passages", "chapter_files", "count_lines", "batch_counts", "doc_revisions", "documents"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``, ...) below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalize(value):
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def rows_of(df) -> Counter:
    return Counter(normalize(tuple(r)) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(normalize(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, expected: Counter) -> None:
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
