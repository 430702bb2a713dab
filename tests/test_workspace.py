"""Test the storage location and cleanup of intermediate results."""

from pathlib import Path

import pytest

from shelfcast import workspace
from shelfcast.sources.files import Folder


def test_scratch_folder_is_deleted_on_exit_and_existing_folder_is_preserved(
    spark, tmp_path
):
    with workspace.scratch_folder(spark) as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/rows")
    assert not Path(scratch_dir).exists()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporarily():
        pass
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        master, conf = "spark://cluster:7077", {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(FakeClusterSession())
