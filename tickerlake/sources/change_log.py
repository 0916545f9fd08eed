"""A keyed merge-on-read table. Updates are appended, so write cost scales with the size of the change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from tickerlake.sources import files
from tickerlake.sources.tables import create_empty_df

_SIDES = ("a", "b")
_COMMIT_MARKER_PREFIX = "_committed-"


@dataclass(frozen=True)
class ChangeLogTable:
    """A base snapshot plus deltas, stored in ``version=N`` Parquet directories.

    The latest version of a key contains all rows for that key. A version is visible only once its commit
    marker exists, so an interrupted write leaves the table unchanged. After ``max_changes`` deltas, the table
    is compacted into a new base snapshot, alternating between two directories.
    Only one writer is supported at a time, and ``keys`` must be non-null.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 16

    def read(self) -> DataFrame:
        side, versions = self._current()
        if not versions:
            return create_empty_df(self.spark, self.schema)
        base_df = self._read(side, versions[:1]).drop("version")
        if len(versions) == 1:
            return base_df
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        changes_df = self._read(side, versions[1:])
        latest_df = (
            changes_df.withColumn("age", version_rank)
            .filter("age = 1")
            .select(*base_df.columns)
        )
        return latest_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        side, versions = self._current()
        next_side = _SIDES[1 - _SIDES.index(side)]
        version = max(versions, default=0) + 1
        directory = f"{self.location}/{next_side}"
        files.validate_output_dir(self.spark, directory, "version=")
        writer = self._conformed(df).withColumn("version", lit(version)).write
        writer.option("partitionOverwriteMode", "static").parquet(
            directory, "overwrite", partitionBy="version"
        )
        files.create_dir(self.spark, f"{directory}/version={version}")
        files.touch(self.spark, f"{directory}/{_COMMIT_MARKER_PREFIX}{version}")

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with matching keys."""
        if len(self._current()[1]) > self.max_changes:
            self.overwrite(self.read())
        side, versions = self._current()
        directory = f"{self.location}/{side}"
        version = max(versions, default=0) + 1
        self._conformed(df).hint("rebalance").write.parquet(
            f"{directory}/version={version}", "overwrite"
        )
        files.touch(self.spark, f"{directory}/{_COMMIT_MARKER_PREFIX}{version}")

    def merge(
        self,
        incoming_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``resolve(existing_df, incoming_df)``, where ``existing_df`` has the stored rows with matching keys."""
        incoming_df.persist()
        try:
            if incoming_df.count():
                self.upsert(
                    resolve(
                        self.read().join(incoming_df, list(self.keys), "left_semi"),
                        incoming_df,
                    )
                )
        finally:
            incoming_df.unpersist()

    def _current(self) -> tuple[str, list[int]]:
        """Return the name of the directory with the latest commit, and its committed versions in ascending order."""

        def list_versions(side: str) -> list[int]:
            names = files.children(self.spark, f"{self.location}/{side}")
            return sorted(
                int(name.removeprefix(_COMMIT_MARKER_PREFIX))
                for name in names
                if name.startswith(_COMMIT_MARKER_PREFIX)
            )

        return max(
            ((side, list_versions(side)) for side in _SIDES),
            key=lambda candidate: candidate[1][-1:],
        )

    def _read(self, side: str, versions: list[int]) -> DataFrame:
        directory = f"{self.location}/{side}"
        reader = self.spark.read.schema(f"{self.schema}, version long").option(
            "basePath", directory
        )
        return reader.parquet(
            *(f"{directory}/version={version}" for version in versions)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*create_empty_df(self.spark, self.schema).columns)
