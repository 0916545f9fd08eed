"""Shared corpus helpers for table I/O, tokenization, content hashing and row-wise Python functions over Arrow."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.sources.scratch import temporary_dir
from tickerlake.sources.tables import overwrite_and_reload

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of Arrow rows converted to Python objects at a time.
_MAX_BATCH_ROWS = 256

CheckpointFn = Callable[[DataFrame], DataFrame]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def utf8_of(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def digest(text: Column) -> Column:
    """Return the SHA-256 content hash of a text as bytes."""
    return unhex(sha2(text, 256))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its content hash ``text_id``, deduplicating map-side before the shuffle."""
    return docs.groupBy(digest(text_or_empty()).alias("text_id")).agg(
        first(text_or_empty()).alias("text")
    )


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared storage. The checkpoints are deleted on exit."""
    table_ids = count()
    with temporary_dir(spark, label) as temp_dir:
        yield lambda df: overwrite_and_reload(df, f"{temp_dir}/{next(table_ids)}")


def parse_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    func: Callable[..., tuple],
    args: Sequence[Column],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func(*args)`` to each row and return the ``keep`` columns followed by the ``result_ddl`` columns."""
    input_df = df.select(
        *keep, *(arg.alias(f"_argument_{i}") for i, arg in enumerate(args))
    )
    n_keep = len(keep)
    result_schema = parse_arrow_schema(result_ddl)
    schema = StructType(
        input_df.schema.fields[:n_keep] + StructType.fromDDL(result_ddl).fields
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = list(
                map(func, *(column.to_pylist() for column in batch.columns[n_keep:]))
            )
            yield pa.record_batch(
                batch.columns[:n_keep]
                + to_record_batch(results, result_schema).columns,
                names=schema.names,
            )

    return input_df.mapInArrow(map_batches, schema)
