"""Test output publishing under file system failures."""

import pytest

from fourfold.sources.folders import Folder
from fourfold.sources.outputs import OutputPublisher


def test_restores_previous_output_when_staging_rename_fails(
    spark, tmp_path, monkeypatch
):
    publisher = OutputPublisher(spark, str(tmp_path))
    original_move_to = Folder.move_to
    publisher.write_table("numbers", spark.range(3))

    def fail_staging_move(folder, target):
        if "_staging" in folder.path:
            raise OSError("the file system is busy")
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="busy"):
        publisher.write_table("numbers", spark.range(5))
    assert spark.read.parquet(publisher.path("numbers")).count() == 3
