"""The command line: usage errors and one end-to-end run."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from lexirank.cli import main

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_missing_output_is_a_usage_error():
    with pytest.raises(SystemExit) as info:
        main(["build-index", "/some/input"])
    assert info.value.code == 2


def test_build_index_from_the_command_line(tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "chap1").write_text("The cat, the HAT.\n")
    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "lexirank", "build-index", str(src), str(out), "--counts", str(tmp_path / "counts")],
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join((out / p).read_text() for p in parts)
    assert text == "cat\n<chap1,\t1>\nhat\n<chap1,\t1>\nthe\n<chap1,\t2>\n"


def test_strict_ranking_fails_on_a_malformed_count_line(tmp_path):
    src = tmp_path / "run1Temp"
    src.mkdir()
    (src / "part-r-00000").write_text("cat-chap1\t2\ncat-chap2\tNaN\n")
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "lexirank", "rank-counts", str(src), str(tmp_path / "out"), "--strict"],
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode != 0
    assert "malformed count line" in done.stderr
