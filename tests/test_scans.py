"""Files of an upload folder are dealt out and moved; all of them are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tallyframe.sources import scans


def test_neighbouring_files_share_a_task(spark):
    paths = [f"{folder}/{i}.png" for i in range(40) for folder in "abcdefgh"]
    rows = scans.by_folder(spark.createDataFrame([(p,) for p in paths], "path string")).withColumn("task", F.spark_partition_id()).collect()
    assert [r.path for r in rows] == sorted(paths) and len({r.task for r in rows}) > 4


def test_moving_again_goes_on_and_a_lost_file_raises(spark, tmp_path):
    names, inbox, archive = ["a/1.png", "a/b/2.png", "3.png"], tmp_path / "inbox", tmp_path / "archive"
    for name in names:
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text(name)
    files = spark.createDataFrame([(n,) for n in names], "path string")
    for _ in range(2):
        assert scans.move_files(files, str(inbox), str(archive)) == 3
        assert [(archive / n).read_text() for n in names] == names
    with pytest.raises(Exception, match="lost.png"):
        scans.move_files(spark.createDataFrame([("lost.png",)], "path string"), str(inbox), str(archive))
