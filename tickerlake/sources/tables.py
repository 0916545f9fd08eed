"""Read the input tables, stored as ``<table>.parquet`` files or directories in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.session import with_default_settings
from tickerlake.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a job's Parquet output with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, location):
        return create_empty_df(spark, schema)
    df = files.with_batched_listing(spark).read.schema(schema).parquet(location)
    return bind_to_session(spark, df.select(*_to_struct_type(schema).names))


def overwrite_and_reload(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` with ``df`` and read it back."""
    files.validate_output_dir(df.sparkSession, location)
    df.write.parquet(location, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).limit(0).select(*columns)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` so it runs with that session's settings. A union inherits its first input's session."""
    return create_empty_df(spark, df.schema).union(df)


def with_full_parallelism(df: DataFrame) -> DataFrame:
    """Preserve parallelism for small shuffles. Creating files and directories costs more than data size suggests."""
    return bind_to_session(
        with_default_settings(
            df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
        ),
        df,
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
