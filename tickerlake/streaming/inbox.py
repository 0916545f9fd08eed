"""Inboxes: append-only Parquet directories, one per input table, used as streaming file sources."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerlake import schemas
from tickerlake.functions.numbers import hash_bucket
from tickerlake.session import ROCKSDB_STATE_STORE_SETTINGS, with_default_settings
from tickerlake.sources import files
from tickerlake.sources.scratch import temporary_dir
from tickerlake.sources.tables import overwrite_and_reload

NUM_DELIVERIES = 3

# Called with one stream per input table, followed by the output location.
StreamJob = Callable[..., DataStreamWriter]


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the files under ``<inbox>/<table>`` as a stream, using the input table's schema."""
    files.create_dir(spark, f"{inbox}/{table}")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{inbox}/{table}")


def write_to_inbox(df: DataFrame, inbox: str, table: str) -> None:
    """Append rows to an input table's inbox. Each file becomes visible only once it is complete."""
    df.write.parquet(f"{inbox}/{table}", "append")


def process_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def with_materialized_batch(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler so that it receives a materialized batch it can reuse without recomputation."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with temporary_dir(batch.sparkSession, "batch") as temp_dir:
            handler(overwrite_and_reload(batch, f"{temp_dir}/rows"), batch_id)

    return wrapper


def replay(
    tables: Mapping[str, DataFrame],
    job: StreamJob,
    output_path: str,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay whole tables through a streaming job, split into ``deliveries`` hash buckets in arbitrary row order.

    The job is stopped after each delivery and resumed from its checkpoint.
    """
    caller_session = next(iter(tables.values())).sparkSession
    # Adaptive execution cannot coalesce streaming state partitions, so limit them to one per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            caller_session.sparkContext.defaultParallelism
        )
    }
    spark = with_default_settings(
        caller_session, shuffle_settings | ROCKSDB_STATE_STORE_SETTINGS
    )
    with temporary_dir(spark, "replay") as work_dir:
        for name, df in tables.items():
            bucketed = df.withColumn("delivery", hash_bucket(deliveries, df.columns[0]))
            bucketed.write.parquet(f"{work_dir}/waiting/{name}", partitionBy="delivery")
        writer = job(
            *[read_inbox_stream(spark, f"{work_dir}/inbox", name) for name in tables],
            output_path,
        )
        for delivery in range(deliveries):
            for name in tables:
                staged_path = f"{work_dir}/waiting/{name}/delivery={delivery}"
                if files.exists(spark, staged_path):
                    files.move(
                        spark, staged_path, f"{work_dir}/inbox/{name}/{delivery}"
                    )
            process_available(writer, f"{work_dir}/checkpoint")
