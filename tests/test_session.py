"""Where jobs put written intermediates when no shared folder is named."""

from __future__ import annotations

import pytest

from emporium.session import shared_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/fresh"


class _Session:
    """A stand-in exposing only what shared_root reads."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_mode_gets_a_fresh_folder():
    session = _Session("local[4]")
    root = shared_root(session)
    assert root.startswith("file:") and root.endswith("/fresh")
    assert shared_root(session) == root


def test_cluster_without_a_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn"))


def test_named_folder_wins(spark):
    assert shared_root(spark) == (spark.conf.get("spark.checkpoint.dir", None)
                                  or spark.sparkContext.getCheckpointDir()).rstrip("/")
