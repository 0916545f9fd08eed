"""File system operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import re
import uuid

from pyspark.sql import SparkSession

from tickerlake.session import with_default_settings


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, resolved against Spark's default scheme and working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def validate_output_dir(
    spark: SparkSession, location: str, entry_prefix: str = "part-"
) -> None:
    """Raise ``FileExistsError`` if an overwrite would delete entries that do not look like a previous run's output."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return
    # Globs cannot negate a prefix, so enumerate every position where a name can end early or diverge from it.
    mismatch_globs = [
        f"{entry_prefix[:i]}{{,[!{entry_prefix[i]}]*}}"
        for i in range(1, len(entry_prefix))
    ]
    pattern = "{" + ",".join([f"[!{entry_prefix[0]}_.]*", *mismatch_globs]) + "}"
    unexpected = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    if len(unexpected):
        raise FileExistsError(
            f"{location} holds {unexpected[0].getPath().getName()!r}, which this job did not write"
        )


def validate_path_segment(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not safe to use as a single path segment."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot be used as the name of a folder")


def create_dir(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def with_batched_listing(spark: SparkSession) -> SparkSession:
    """Return a session that runs partition discovery in a few tasks per core instead of one task per directory."""
    num_tasks = max(16, 2 * spark.sparkContext.defaultParallelism)
    return with_default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


class ManagedDirectory:
    """A newly created, uniquely named directory. This is the only kind of location that this package deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._spark = spark
        create_dir(spark, self.location)

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        file_system, path = _resolve_hadoop_path(self._spark, f"{self.location}/{name}")
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.location)
        file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
