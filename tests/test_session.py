"""Where intermediate tables go: the session's shared checkpoint folder."""

import pytest

from tractshift.session import checkpoint_dir, shared_path


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self._current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self._current

    def setCheckpointDir(self, path):
        self.set_to = path
        self._current = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("spark://master:7077"))


def test_cluster_uses_the_folder_it_names():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert checkpoint_dir(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.set_to == "hdfs://nn/shared/ckpt"


def test_a_folder_already_set_on_the_context_wins():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/other"}, current="hdfs://nn/ckpt/abc")
    assert checkpoint_dir(s) == "hdfs://nn/ckpt/abc"
    assert s.sparkContext.set_to is None


def test_local_mode_makes_a_folder_of_its_own(spark):
    path = shared_path(spark, "example")
    assert path.startswith(checkpoint_dir(spark).rstrip("/") + "/tables/example/")
    assert shared_path(spark, "example") != path
