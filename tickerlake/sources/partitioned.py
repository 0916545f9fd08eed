"""Reads, writes and crash-safe merges for partitioned Parquet tables."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    try_url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickerlake.session import with_default_settings, with_size_limits
from tickerlake.sources import files
from tickerlake.sources.tables import (
    bind_to_session,
    create_empty_df,
    with_full_parallelism,
    read_parquet_or_empty,
)
from tickerlake.sources.trees import FileTree

ROWS_PER_FILE = 5_000_000
ROWS_PER_TASK = 500_000
# Spark sizes tasks by compressed bytes, but this highly compressible data needs over 10x that much space to sort.
_TASK_SIZE_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**24,
    "spark.sql.files.maxPartitionBytes": 2**25,
}
_MIN_SHUFFLE_PARTITIONS = 200
# The placeholder that Spark and Hive use for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark and Hive percent-encode in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def decode_partition_value(name: Column) -> Column:
    """Decode a percent-encoded partition value. The Hive default partition decodes to null."""
    decoded = try_url_decode(F.replace(name, lit("+"), lit("%2B")))
    return when(name != _HIVE_DEFAULT_PARTITION, coalesce(decoded, name))


def read_partitions(
    spark: SparkSession, location: str, schema: str, key: str, values: Iterable
) -> DataFrame:
    """Read the partitions with the given date or numeric values, without listing any other directories."""
    paths = [
        f"{location}/{key}={_HIVE_DEFAULT_PARTITION if value is None else value}"
        for value in values
    ]
    existing_paths = [path for path in paths if files.exists(spark, path)]
    empty_df = create_empty_df(spark, schema)
    if not existing_paths:
        return empty_df
    reader = (
        files.with_batched_listing(spark)
        .read.schema(schema)
        .option("basePath", location)
    )
    return empty_df.unionByName(reader.parquet(*existing_paths))


def read_many_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Read a heavily partitioned table, optionally pruned by ``where``, a predicate on the partition keys.

    Spark's reader parses every file path on the driver and launches a task for every few files. On a mounted
    file system, executors list and read the files directly instead. They read every column in ``schema``,
    which must include the partition keys.
    """
    tree = FileTree(spark, location)
    predicate = lit(True) if where is None else where
    if not tree.is_mounted:
        return read_parquet_or_empty(spark, location, schema).filter(predicate)
    partition_pattern = "^" + "".join(f"{re.escape(key)}=([^/]*)/" for key in keys)
    partition_columns = [
        decode_partition_value(regexp_extract("path", partition_pattern, level))
        .cast(schema[key].dataType)
        .alias(key)
        for level, key in enumerate(keys, 1)
    ]
    files_df = tree.list_files("", len(keys)).filter(
        col("path").rlike(partition_pattern) & (col("bytes") > 0)
    )
    data_schema = StructType([field for field in schema if field.name not in keys])
    return tree.read_parquet(
        files_df.select("path", *partition_columns).filter(predicate), data_schema
    ).select(*schema.names)


def write_partitioned(
    rows: DataFrame,
    location: str,
    keys: Sequence[str],
    sort_by: Sequence[str] = (),
    replace: str = "table",
    rows_per_file: int = ROWS_PER_FILE,
    sizes: Mapping[tuple, int] | None = None,
) -> None:
    """Write partitioned Parquet with few files per partition.

    ``replace`` is ``table`` (static overwrite), ``partitions`` (dynamic overwrite) or ``nothing`` (append).

    Rebalancing sends a small partition to one task and splits a large one across many. It relies on compressed
    size, which is a poor estimate for repetitive data. If ``sizes`` gives the row count of each partition,
    tasks are sized by row count instead.
    """
    save_mode, overwrite_mode = {
        "table": ("overwrite", "static"),
        "partitions": ("overwrite", "dynamic"),
        "nothing": ("append", "static"),
    }[replace]
    if replace != "nothing":
        files.validate_output_dir(rows.sparkSession, location, f"{keys[0]}=")
    sorted_df = _repartition_and_sort(rows, keys, sort_by, sizes)
    writer = sorted_df.write.options(
        partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=rows_per_file
    )
    writer.parquet(location, save_mode, partitionBy=list(keys))


def write_many_partitions(rows: DataFrame, location: str, keys: Sequence[str]) -> None:
    """Overwrite a table that has many, mostly small, partitions. Write ``_SUCCESS`` on completion.

    On a mounted file system, Spark's writer can spawn several processes per file to set permissions, and it
    commits directories sequentially. In that case Spark only initializes the table and executors write the
    files directly.
    """
    spark = rows.sparkSession
    tree = FileTree(spark, location)
    if not tree.is_mounted:
        write_partitioned(rows, location, keys)
        return

    def build_partition_path(values: tuple) -> str:
        encoded_values = [
            _ESCAPED_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
            )
            for value in values
        ]
        return "/".join(f"{key}={value}" for key, value in zip(keys, encoded_values))

    files.validate_output_dir(spark, location, f"{keys[0]}=")
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    rows.limit(0).write.options(**options).parquet(
        location, "overwrite", partitionBy=list(keys)
    )
    tree.write_parquet(_repartition_and_sort(rows, keys), keys, build_partition_path)
    files.touch(spark, f"{location}/_SUCCESS")
    spark.catalog.refreshByPath(location)


def with_bounded_task_size(rows: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Bind the DataFrame to a session that limits task size for scans, joins and aggregations."""
    spark = rows.sparkSession
    # AQE can coalesce the shuffle partitions of an outer join but cannot split them.
    num_partitions = max(
        _MIN_SHUFFLE_PARTITIONS,
        min_partitions,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    spark = with_default_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        },
    )
    return bind_to_session(with_size_limits(spark, _TASK_SIZE_LIMITS), rows)


def _repartition_and_sort(
    rows: DataFrame,
    keys: Sequence[str],
    sort_by: Sequence[str] = (),
    sizes: Mapping[tuple, int] | None = None,
) -> DataFrame:
    """Repartition into tasks of bounded size, then sort each partition by ``keys`` and ``sort_by``."""
    if sizes:
        num_tasks = sum(sizes.values()) // ROWS_PER_TASK + 1
        salted_df = _with_salted_position(
            with_full_parallelism(with_bounded_task_size(rows, num_tasks)), keys, sizes
        )
        repartitioned_df = salted_df.repartitionById(
            num_tasks, (col("_place") / ROWS_PER_TASK).cast("int")
        ).drop("_place")
    else:
        repartitioned_df = with_full_parallelism(with_bounded_task_size(rows)).hint(
            "rebalance", *keys
        )
    return repartitioned_df.sortWithinPartitions(*keys, *sort_by)


def _with_salted_position(
    rows: DataFrame, keys: Sequence[str], sizes: Mapping[tuple, int]
) -> DataFrame:
    """Assign consecutive ranges to the partitions, and hash each row to a position (``_place``) in its range.

    Rows whose partition is missing from ``sizes`` get position 0.
    """
    start_offsets = accumulate(sizes.values(), initial=0)
    schema = (
        StructType()
        .add("_key", rows.select(*keys).schema.toNullable())
        .add("_start", "long")
        .add("_size", "long")
    )
    ranges_df = rows.sparkSession.createDataFrame(
        list(zip(sizes, start_offsets, sizes.values())), schema
    )
    # Salt with the input partition ID to spread exact duplicates. Unlike a random salt, it is stable across retries.
    offset = pmod(
        xxhash64(*rows.columns, spark_partition_id()), greatest("_size", lit(1))
    )
    joined_df = rows.join(broadcast(ranges_df), struct(*keys) == col("_key"), "left")
    return joined_df.select(
        *rows.columns, (zeroifnull("_start") + offset).alias("_place")
    )


@dataclass(frozen=True)
class MergeTable:
    """A partitioned copy-on-write Parquet table. Only one writer is supported at a time.

    Overwriting a partition deletes it before its replacement is moved in, so a crash in between would
    lose data. New partitions are therefore first written under ``_staged``, which readers ignore, and the
    next merge recovers anything that was staged but not published. A merge deletes only its own staging directory.

    ``partition`` must be a non-null day or month column. If changes are not clustered in time,
    ``ChangeLogTable`` has far lower write amplification.
    """

    spark: SparkSession
    location: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.location, self.schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self.finish_stopped_merge()
        write_partitioned(rows, self.location, [self.partition])

    def merge(
        self,
        incoming_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the affected partitions with ``resolve(existing_df, incoming_df)`` and return their contents."""
        self.finish_stopped_merge()
        incoming_df.persist()
        try:
            affected_partitions = [
                row[0]
                for row in incoming_df.select(self.partition).distinct().collect()
            ]
            if not affected_partitions:
                return create_empty_df(self.spark, self.schema)
            existing_df = read_partitions(
                self.spark,
                self.location,
                self.schema,
                self.partition,
                affected_partitions,
            )
            staging_dir = files.ManagedDirectory(
                self.spark, f"{self.location}/_staged", "merge"
            )
            resolve(existing_df, incoming_df).select(
                *existing_df.columns
            ).write.parquet(f"{staging_dir.location}/rows")
        finally:
            incoming_df.unpersist()
        files.touch(self.spark, f"{staging_dir.location}/ready")
        self._publish(staging_dir.location)
        staging_dir.remove("ready")
        staging_dir.remove()
        return read_partitions(
            self.spark, self.location, self.schema, self.partition, affected_partitions
        )

    def upsert(self, incoming_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the incoming rows, replacing rows with matching keys in the affected partitions."""
        self.merge(
            incoming_df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(keys), "left_anti"
            ).unionByName(new_df),
        )

    def finish_stopped_merge(self) -> None:
        """Recover from an interrupted merge by publishing any fully staged but unpublished data."""
        for name in files.children(self.spark, f"{self.location}/_staged"):
            staging_path = f"{self.location}/_staged/{name}"
            markers = files.children(self.spark, staging_path)
            if "ready" in markers and "published" not in markers:
                self._publish(staging_path)

    def _publish(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        write_partitioned(
            staged_df, self.location, [self.partition], replace="partitions"
        )
        files.touch(self.spark, f"{staging_path}/published")
