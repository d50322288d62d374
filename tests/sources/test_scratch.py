from unittest import mock

import pytest
from pyspark.sql import functions as F

from smeltery.sources.scratch import materialize, materialize_measured, shared_folder


def mock_cluster_session(conf: dict[str, str]) -> mock.Mock:
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("count", [0, 10])
def test_metrics_are_collected_during_materialization(spark, count):
    materialized_df, metrics = materialize_measured(
        spark.range(count).distinct(), rows=F.count("*")
    )
    assert metrics == {"rows": count}
    assert materialized_df.count() == count
