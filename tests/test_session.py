from types import SimpleNamespace

import pytest

from spendlens.session import checkpoint, new_scratch_folder, shared_folder


class FakeContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session_without_shared_folder(master):
    return SimpleNamespace(conf={}, sparkContext=FakeContext(master))


def test_scratch_folders_and_checkpoints_use_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark).startswith(checkpoint_dir)
    assert new_scratch_folder(spark) != new_scratch_folder(spark)
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder(master))


def test_local_mode_reuses_one_temporary_folder():
    session = session_without_shared_folder("local[2]")
    assert (
        shared_folder(session) == shared_folder(session) == session.sparkContext.folder
    )
