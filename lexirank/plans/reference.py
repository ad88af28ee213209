"""Reference SQL (DuckDB dialect) stating what several index jobs return.

Each statement reads the input tables as views under their own names
(``passages``, ``batch_counts``, ...).  The test suite runs them in DuckDB and
compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return resources.files("lexirank.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
