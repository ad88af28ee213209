"""Where jobs put intermediate data."""

from __future__ import annotations

import pytest

from lexirank.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_a_cluster_session_without_a_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_a_local_session_without_one_gets_a_local_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root


def test_a_set_folder_is_kept(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()
