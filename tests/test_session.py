"""Session policy: shared checkpoint folder and partition sizing."""

import pytest

from farebox import session


def test_work_dir_lives_under_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_size_for_input_sets_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = session.size_for_input(spark, 100 * 1024 ** 4)
        assert n == 409_600
        assert spark.conf.get("spark.sql.shuffle.partitions") == "409600"
        assert session.size_for_input(spark, 10) == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


class _FakeContext:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        raise AssertionError("must not set a local folder on a cluster")


class _FakeConf:
    def get(self, key, default=None):
        return default

    def set(self, key, value):
        raise AssertionError("must not set a local folder on a cluster")


class _FakeSession:
    sparkContext = _FakeContext()
    conf = _FakeConf()


def test_cluster_without_shared_folder_fails():
    with pytest.raises(session.NoSharedFolder):
        session.checkpoint_root(_FakeSession())
