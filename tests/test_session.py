"""Starting on a cluster: the shared checkpoint folder and the shipped package."""

import os
import zipfile

import pytest

from tallyframe.session import checkpoint_root, ship_package


class StandInContext:
    """Records what a session on a cluster would be asked to do."""

    def __init__(self, master, configured=None):
        self.master, self.configured = master, configured
        self.folder, self.shipped = None, []

    def getConf(self):
        return {"spark.checkpoint.dir": self.configured} if self.configured else {}

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder

    def addPyFile(self, path):
        self.shipped.append(path)


class StandInSession:
    def __init__(self, master, configured=None):
        self.sparkContext, settings = StandInContext(master, configured), {}
        self.conf = type("Conf", (), {"get": staticmethod(settings.get),
                                      "set": staticmethod(settings.__setitem__)})


def test_package_is_a_local_file_even_with_a_remote_checkpoint_folder():
    spark = StandInSession("yarn", "hdfs://nn/checkpoints")
    path = ship_package(spark)
    assert spark.sparkContext.shipped == [path] and os.path.isfile(path)
    assert "tallyframe/session.py" in zipfile.ZipFile(path).namelist()
    assert ship_package(spark) is None and len(spark.sparkContext.shipped) == 1
    assert checkpoint_root(spark) == "hdfs://nn/checkpoints"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_cluster_without_a_checkpoint_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(StandInSession(master))


def test_local_session_falls_back_to_a_temporary_folder():
    assert checkpoint_root(StandInSession("local[4]"))
