"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources.files import ManagedDirectory
from tickerlake.sources.tables import overwrite_and_reload


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    scratch_dir = ManagedDirectory(
        spark, _get_scratch_root(spark), f"tickerlake-{label}"
    )
    scratch_dir.remove_on_exit()
    return scratch_dir.location


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory that is deleted when the ``with`` block exits."""
    scratch_dir = ManagedDirectory(
        spark, _get_scratch_root(spark), f"tickerlake-{label}"
    )
    try:
        yield scratch_dir.location
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage."""
    return overwrite_and_reload(
        df, f"{create_scratch_dir(df.sparkSession, label)}/rows"
    )


class IterationCheckpointer:
    """Checkpoints each iteration's state as ``materialize`` does, keeping only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = ManagedDirectory(
            spark, _get_scratch_root(spark), f"tickerlake-{label}"
        )
        self._folder.remove_on_exit()
        self._count = 0

    def advance(self, df: DataFrame) -> DataFrame:
        checkpoint_df = overwrite_and_reload(
            df, f"{self._folder.location}/pass-{self._count + 1}"
        )
        self._folder.remove(f"pass-{self._count}")
        self._count += 1
        return checkpoint_df


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()
