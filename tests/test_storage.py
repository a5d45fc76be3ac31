from pathlib import Path
from unittest.mock import Mock

import pytest

from fitwright import storage
from fitwright.sources.tables import JobOutput, ensure_parallelism


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    df = storage.checkpoint(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    assert Path(JobOutput(spark, "job").folder).parent == shared_folder


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_session_without_shared_folder(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = mock_session_without_shared_folder("local[4]")
    folder = storage.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=num_cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert ensure_parallelism(
        partitioned_df.coalesce(1), "id"
    ).rdd.getNumPartitions() == (num_cores if num_cores > 2 else 1)


def test_job_overwrites_only_its_own_output(spark, tmp_path):
    JobOutput(spark, "job", str(tmp_path)).write("numbers", spark.range(5))
    assert (
        JobOutput(spark, "job", str(tmp_path)).write("numbers", spark.range(2)).count()
        == 2
    )
    with pytest.raises(FileExistsError, match="was not written by other_job"):
        JobOutput(spark, "other_job", str(tmp_path)).write("numbers", spark.range(9))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
