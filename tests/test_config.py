"""Where jobs write: the shared folder the session names, never a guess on a cluster."""

from __future__ import annotations

import pytest

from feedlake import config


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in session exposing only what the storage rules read."""

    def __init__(self, master, settings=()):
        self.conf = _Conf(settings)
        self.sparkContext = _Context(master)


def test_root_comes_from_the_session_setting():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "s3a://lake/checkpoints/"})
    assert config.storage_root(session) == "s3a://lake/checkpoints"
    layout = config.new_layout(session, "job")
    assert layout.root.startswith("s3a://lake/checkpoints/feedlake/job-")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        config.storage_root(_Session("yarn"))


def test_a_local_session_without_a_setting_gets_its_own_folder():
    session = _Session("local[2]")
    root = config.storage_root(session)
    assert session.conf.get("spark.checkpoint.dir") == root
    assert config.storage_root(session) == root


def test_fresh_layouts_never_share_a_folder():
    session = _Session("local[2]", {"spark.checkpoint.dir": "/shared"})
    assert config.new_layout(session, "x").root != config.new_layout(session, "x").root
