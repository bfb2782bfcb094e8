"""Where jobs keep checkpoints: the session setting, a local fallback, never a guess on a cluster."""

import pytest

from inkstream.session import checkpoint_root, work_path


# Stand-ins for a session, made up for the test: only the settings the helpers read.
class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_uses_the_session_setting():
    s = _Session("spark://cluster:7077", "hdfs:///shared/ck/")
    assert checkpoint_root(s) == "hdfs:///shared/ck"
    assert work_path(s, "x").startswith("hdfs:///shared/ck/inkstream/x-")


def test_local_mode_falls_back_to_a_scratch_folder():
    s = _Session("local[4]")
    root = checkpoint_root(s)
    assert s.sparkContext.getCheckpointDir() == root


def test_cluster_without_setting_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))
