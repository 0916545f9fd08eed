"""Deduplication for streams in which a row may have an unbounded number of duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears."""
    return deduplicate_locally(df).dropDuplicates()


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` and joins do no map-side aggregation, so all duplicates of a row would be
    shuffled to one task. This step limits that skew to one copy per Arrow batch.
    """
    return df.mapInArrow(_deduplicate_each_batch, df.schema)


def _deduplicate_each_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()
