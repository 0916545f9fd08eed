from types import SimpleNamespace

import pytest

from tests.helpers import SimulatedCrash, stop
from tickerlake.session import with_default_settings
from tickerlake.sources import files, scratch


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file_path] = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
        in file_path
    )


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_failed_job_removes_only_its_own_scratch_dir(spark):
    other_job_dir = scratch.create_scratch_dir(spark, "job")
    with pytest.raises(SimulatedCrash), scratch.temporary_dir(
        spark, "job"
    ) as failed_job_dir:
        stop()
    assert files.exists(spark, other_job_dir) and not files.exists(
        spark, failed_job_dir
    )


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = scratch.IterationCheckpointer(spark, "numbers")
    first_df = checkpointer.advance(spark.range(0, 3, 1, 1))
    [superseded_file] = first_df.inputFiles()
    assert checkpointer.advance(first_df.filter("id > 0")).count() == 2
    assert not files.exists(spark, superseded_file)


def test_default_settings_respect_overrides_and_leave_caller_session_unchanged(
    spark, settings
):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tuned_session = with_default_settings(spark, {key: "7"})
    assert (tuned_session.conf.get(key), spark.conf.get(key, None)) == ("7", None)
    assert tuned_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    settings({key: "9"})
    assert with_default_settings(spark, {key: "7"}).conf.get(key) == "9"


@pytest.mark.parametrize("foreign", ["notes.txt", "p", "part", "party", "zpart-1"])
def test_validate_output_dir_detects_unexpected_file_among_many_part_files(
    spark, tmp_path, foreign
):
    for name in ["_SUCCESS", ".hidden", *(f"part-{i}" for i in range(1000))]:
        (tmp_path / name).touch()
    files.validate_output_dir(spark, str(tmp_path))
    (tmp_path / foreign).touch()
    with pytest.raises(FileExistsError, match=f"'{foreign}'"):
        files.validate_output_dir(spark, str(tmp_path))
