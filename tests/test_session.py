"""Where jobs keep their intermediate tables."""

from types import SimpleNamespace

import pytest

from tidelog.session import checkpoint_root


def session(master, folder=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: folder, set=lambda key, value: None), sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"])
def test_clusters_need_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session(master))
    assert checkpoint_root(session(master, "hdfs:///work")) == "hdfs:///work"


@pytest.mark.parametrize("master", ["local", "local[8]", "local[*]"])
def test_local_runs_get_a_private_folder(master):
    assert "tidelog-" in checkpoint_root(session(master))
