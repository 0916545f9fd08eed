"""Register partitioned Parquet directories as external tables and keep the catalog in sync.

A *manifest* in ``<location>_manifest`` tracks each file's row count and schema, along with every registered
partition. Executors list the directory and diff it against the manifest, so a refresh opens only new files
and registers only new partitions.
"""

import json
import logging
import re
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    regexp_extract,
    str_to_map,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickerlake.session import register_pickle_by_value
from tickerlake.sources import files
from tickerlake.sources.partitioned import decode_partition_value
from tickerlake.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    overwrite_and_reload,
)
from tickerlake.sources.trees import (
    SPARK_SCHEMA_METADATA_KEY,
    FileTree,
    map_concurrently,
)

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

PARTITIONS_PER_CALL = 500
MAX_CONCURRENT_CATALOG_CALLS = 4

# A partition whose files have all been deleted keeps one row with a null path.
_MANIFEST_SCHEMA = "folder string, path string, bytes long, modified long, records long, columns string, is_added boolean"
_FILE_KEY_COLUMNS = ["folder", "path", "bytes", "modified"]
# Refreshes alternate between two manifests. This table property points to the one that matches the catalog,
# and is updated last.
_MANIFEST_PROPERTY = "tickerlake.manifest"


class SchemaConflictError(ValueError):
    """Raised when a table's files have conflicting types for a column."""

    def __init__(self, columns: dict[str, tuple[str, str]]):
        self.columns = columns
        details = "; ".join(
            f"{name} is {left_type} and {right_type}"
            for name, (left_type, right_type) in columns.items()
        )
        super().__init__(f"Column types differ between files: {details}")


@dataclass(frozen=True)
class RefreshResult:
    """A table's catalog state after a refresh.

    ``partitions`` contains the partition keys, a ``status`` (``added``, ``kept`` or ``gone``) and a ``records`` count.
    """

    table: str
    columns: list[str]
    partition_keys: list[str]
    added_columns: list[str]
    partitions: DataFrame


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    partition_schema: str,
    schema: str | None = None,
) -> RefreshResult:
    """Register a directory as an external table, or sync an existing table with its files.

    The table schema is ``schema`` plus any other columns found in the files. Updates are additive: columns
    and partitions stay registered even after their files are deleted.
    """
    keys, location = StructType.fromDDL(partition_schema), files.qualify_path(
        spark, location
    )
    current_path = _get_current_manifest_path(spark, table, location)
    previous_df = (
        read_parquet_or_empty(spark, current_path, _MANIFEST_SCHEMA)
        if current_path
        else create_empty_df(spark, _MANIFEST_SCHEMA)
    )
    path_a, path_b = (f"{location}_manifest/{table}/{side}" for side in "ab")
    next_path = path_b if current_path == path_a else path_a
    manifest_df = overwrite_and_reload(
        _build_updated_manifest(FileTree(spark, location), keys, previous_df), next_path
    )

    # Safe to collect: there is one row per schema version, regardless of the number of files.
    file_schemas = (
        manifest_df.where("path IS NOT NULL").select("columns").distinct().collect()
    )
    merged_schema = StructType.fromDDL(schema) if schema else StructType()
    for (schema_json,) in sorted(file_schemas):
        merged_schema = StructType(
            merged_schema.fields
            + _find_new_columns(
                merged_schema, StructType.fromJson(json.loads(schema_json)).toNullable()
            )
        )
    added_columns = _create_or_evolve_table(spark, table, location, keys, merged_schema)

    partitions_df = _summarize_partitions(manifest_df, keys)
    _add_partitions(
        table, location, partitions_df.where("status = 'added'"), keys.names
    )
    set_clause = (
        f"SET TBLPROPERTIES ('{_MANIFEST_PROPERTY}' = {_to_sql_literal(next_path)})"
    )
    spark.sql(f"ALTER TABLE IDENTIFIER(:table) {set_clause}", {"table": table})
    spark.catalog.refreshTable(table)
    data_columns = [
        name for name in spark.table(table).columns if name not in keys.names
    ]
    return RefreshResult(
        table, data_columns, keys.names, added_columns, partitions_df.drop("folder")
    )


def refresh_table(
    spark: SparkSession,
    table: str,
    location: str,
    partition_schema: str,
    schema: str | None = None,
    vanished_log: str | None = None,
) -> RefreshResult:
    """Run ``register_table`` and log the result.

    Partitions with no remaining files trigger a warning and are appended to ``vanished_log``, if given.
    """
    result = register_table(spark, table, location, partition_schema, schema)
    missing_df = result.partitions.where("status = 'gone'").select(
        *result.partition_keys
    )
    if count := missing_df.count():
        log.warning(
            "%d partitions of %s have no files any more, such as %s",
            count,
            table,
            missing_df.take(5),
        )
        if vanished_log:
            audit_df = missing_df.withColumns(
                {"table": lit(table), "noticed_at": current_timestamp()}
            )
            audit_df.write.parquet(vanished_log, "append")
    log.info(
        "%s has columns %s and partition keys %s",
        table,
        result.columns,
        result.partition_keys,
    )
    return result


def _get_current_manifest_path(
    spark: SparkSession, table: str, location: str
) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    metadata = json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        ).first()[0]
    )
    registered_location = metadata.get("location")
    if (
        registered_location is None
        or files.qualify_path(spark, registered_location) != location
    ):
        raise ValueError(
            f"The name {table} already stands for {registered_location or 'a view'}, not for {location}"
        )
    return metadata.get("table_properties", {}).get(_MANIFEST_PROPERTY)


def _build_updated_manifest(
    tree: FileTree, keys: StructType, known: DataFrame
) -> DataFrame:
    partition_pattern = (
        "^(" + "/".join(f"{re.escape(key)}=[^/]*" for key in keys.names) + ")/"
    )
    files_df = tree.list_files("", len(keys)).withColumn(
        "folder", regexp_extract("path", partition_pattern, 1)
    )
    diff_df = (
        files_df.where("folder <> '' AND bytes > 0")
        .withColumn("is_listed", lit(True))
        .unionByName(
            known.withColumn("is_listed", lit(False)), allowMissingColumns=True
        )
        .repartition(known.sparkSession.sparkContext.defaultParallelism, "folder")
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_and("is_listed").alias("is_new"),
            struct(
                F.max("records").alias("records"), F.max("columns").alias("columns")
            ).alias("remembered"),
        )
        .withColumn("is_added", expr("bool_and(is_new) OVER (PARTITION BY folder)"))
    )
    is_listed = col("is_listed")
    is_new = col("is_new")
    new_footer = tree.read(
        when(is_new, col("path")), _read_footer, "struct<records:long,columns:string>"
    )
    footer = when(is_new, new_footer).when(is_listed, col("remembered"))
    file_columns = [
        when(is_listed, col(column)).alias(column) for column in _FILE_KEY_COLUMNS[1:]
    ]
    manifest_df = diff_df.select(
        "folder", *file_columns, footer.alias("footer"), "is_added"
    )
    return manifest_df.select(*_FILE_KEY_COLUMNS, "footer.*", "is_added").distinct()


def _read_footer(source: pa.NativeFile) -> tuple[int, str]:
    footer = pq.read_metadata(source)
    if spark_schema := (footer.metadata or {}).get(SPARK_SCHEMA_METADATA_KEY):
        return footer.num_rows, spark_schema.decode()
    return (
        footer.num_rows,
        from_arrow_schema(
            footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True
        ).json(),
    )


def _summarize_partitions(manifest_df: DataFrame, keys: StructType) -> DataFrame:
    status = (
        when(F.count("path") == 0, "gone")
        .when(bool_or("is_added"), "added")
        .otherwise("kept")
    )
    encoded_values = str_to_map("folder", lit("/"), lit("="))
    return manifest_df.groupBy("folder").agg(
        *[
            decode_partition_value(encoded_values[key.name])
            .cast(key.dataType)
            .alias(key.name)
            for key in keys
        ],
        status.alias("status"),
        coalesce(F.sum("records"), lit(0)).alias("records"),
    )


def _add_partitions(
    table: str, location: str, partitions_df: DataFrame, keys: list[str]
) -> None:
    """Register partitions in concurrent batches, since only the driver can update the catalog."""

    def build_partition_clause(partition: Row) -> str:
        partition_spec = ", ".join(
            f"`{key}` = {_to_sql_literal(partition[key])}" for key in keys
        )
        return f"PARTITION ({partition_spec}) LOCATION {_to_sql_literal(f'{location}/{partition.folder}')}"

    def add_batch(batch: str) -> None:
        partitions_df.sparkSession.sql(
            f"ALTER TABLE IDENTIFIER({_to_sql_literal(table)}) ADD IF NOT EXISTS {batch}"
        )

    string_keys_df = partitions_df.select(
        "folder", *[col(key).cast("string") for key in keys]
    )
    clauses = map(
        build_partition_clause, string_keys_df.toLocalIterator(prefetchPartitions=True)
    )
    batches = iter(lambda: " ".join(islice(clauses, PARTITIONS_PER_CALL)), "")
    list(map_concurrently(add_batch, batches, MAX_CONCURRENT_CATALOG_CALLS))


def _to_sql_literal(text: str | None) -> str:
    """Return a SQL string literal, escaped to prevent injection and variable substitution, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'"
        + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def _create_or_evolve_table(
    spark: SparkSession, table: str, location: str, keys: StructType, wanted: StructType
) -> list[str]:
    """Create the table or add its missing columns. Return the names of the columns added to an existing table."""
    if not spark.catalog.tableExists(table):
        if database := table.rpartition(".")[0]:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
                {"database": database},
            )
        table_schema = StructType(_find_new_columns(keys, wanted) + keys.fields)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({table_schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(keys.names)}) LOCATION :location",
            {"table": table, "location": location},
        )
    new_columns = StructType(_find_new_columns(spark.table(table).schema, wanted))
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({new_columns.toDDL()})",
            {"table": table},
        )
    return new_columns.names


def _find_new_columns(known: StructType, incoming: StructType) -> list[StructField]:
    conflicts = {
        field.name: (
            field.dataType.simpleString(),
            incoming[field.name].dataType.simpleString(),
        )
        for field in known
        if field.name in incoming.names
        and field.dataType != incoming[field.name].dataType
    }
    if conflicts:
        raise SchemaConflictError(conflicts)
    return [field for field in incoming if field.name not in known.names]
