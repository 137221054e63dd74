from unittest.mock import Mock

import pytest

from beatlake.storage.scratch import Workspace, materialize, new_scratch_path
from tests.support.rows import column, local_path


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert column(materialized_df, "id") == [0, 1, 2]
    assert local_path(materialized_df.inputFiles()[0]).is_relative_to(
        local_path(checkpoint_dir)
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "numbers")


def test_workspace_cleans_up_all_but_retained_results(spark):
    with Workspace(spark, "numbers") as workspace:
        temp_df = workspace.store(spark.range(3), "passing")
        retained_df = workspace.keep(temp_df.distinct(), "kept")
    assert column(retained_df, "id") == [0, 1, 2]
    assert not local_path(temp_df.inputFiles()[0]).exists()
