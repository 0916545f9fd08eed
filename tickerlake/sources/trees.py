"""Distributed I/O for directory trees too large for one process. Spark tasks list, read and write files via Arrow."""

import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickerlake.session import register_pickle_by_value, with_size_limits
from tickerlake.sources import files
from tickerlake.sources.tables import bind_to_session, with_full_parallelism

register_pickle_by_value(__name__)

# On these stores, uploads are atomic and calls are dominated by network latency.
_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")
_MAX_CONCURRENT_CALLS_PER_TASK = 16
_LISTING_BATCH_SIZE = 1000
_ROW_BATCH_SIZE = 2048
_FILE_BATCH_SIZE = 100
# Target batch size for file contents sent between Spark and Python, regardless of the number of files per task.
BATCH_BYTES = 2**20
# Below this row count, Parquet dictionary encoding and statistics cost more time and space than they save.
_SMALL_BATCH_ROWS = 32
_LISTING_SCHEMA = "path string, bytes long, modified long"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
)
# Parquet footer metadata key from which Spark reads the schema.
SPARK_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


class FileTree:
    """The files under a root directory. All paths are relative to the root and match the stored names verbatim."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._uri = re.sub(r"^s3[an]:", "s3:", files.to_uri(spark, root))

    @property
    def is_mounted(self) -> bool:
        """Whether the root is on a local or shared filesystem, i.e. has the ``file:`` scheme."""
        return self._uri.startswith("file:")

    def list_files(
        self, folder: str, depth: int, top_level_filter: Column | None = None
    ) -> DataFrame:
        """List the ``path``, ``bytes`` and ``modified`` time of files ``depth`` directories below ``folder``.

        ``top_level_filter`` is a predicate on the ``path`` of first-level directories; those that do not match are
        pruned. Names starting with ``.`` or ``_`` are skipped. The first two levels are repartitioned across all
        cores so that a large directory is not traversed by a single task.
        """
        entries = self._spark.range(0, 1, 1, 1).select(lit(folder).alias("path"))
        fanout_depth = min(depth, 2)
        for level in range(fanout_depth):
            entries = entries.mapInArrow(
                partial(_walk_directories, self._uri, [False]), _LISTING_SCHEMA
            ).select("path")
            if level == 0 and top_level_filter is not None:
                entries = entries.where(top_level_filter)
            entries = repartition_by_path(entries)
        return entries.mapInArrow(
            partial(
                _walk_directories, self._uri, [False] * (depth - fanout_depth) + [True]
            ),
            _LISTING_SCHEMA,
        )

    def read(
        self, path: Column, reader: Callable[[pa.NativeFile], object], result_type: str
    ) -> Column:
        """Apply ``reader`` to each file. No file is opened for null paths, filtered rows or unused results."""
        uri = self._uri
        arrow_type = to_arrow_type(DataType.fromDDL(result_type))

        @arrow_udf(result_type)
        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            store, root = FileSystem.from_uri(uri)

            def read_file(relative_path: str | None) -> tuple[object, int]:
                if relative_path is None:
                    return None, 0
                with store.open_input_file(f"{root}/{relative_path}") as source:
                    return reader(source), source.size()

            for paths in batches:
                results, buffered_bytes = [], 0
                for result, size in _map_io_calls(store, read_file, paths.to_pylist()):
                    if results and buffered_bytes + size > BATCH_BYTES:
                        yield pa.array(results, arrow_type)
                        results, buffered_bytes = [], 0
                    results.append(result)
                    buffered_bytes += size
                yield pa.array(results, arrow_type)

        return read_files(path)

    def read_parquet(self, listing: DataFrame, columns: StructType) -> DataFrame:
        """Read ``columns`` from the Parquet file at each ``path`` and append the other columns of ``listing``.

        Missing columns are filled with nulls. Files are streamed one batch at a time, so they can be of any size.
        """
        output_schema = StructType(
            columns.fields + listing.drop("path").schema.fields
        ).toNullable()
        read_fn = partial(
            _read_parquet_files, self._uri, to_arrow_schema(columns.toNullable())
        )
        return repartition_by_path(listing).mapInArrow(read_fn, output_schema)

    def write(self, contents: DataFrame) -> int:
        """Write each ``body`` to its ``path`` and return the number of files written.

        Spark's partitioned writer cannot set file names and commits directories sequentially. Here each file
        is replaced atomically and task retries are idempotent, so no commit step is needed.
        """
        files_df = with_full_parallelism(contents).select(
            "path", col("body").cast("binary")
        )
        return _write_in_batches(files_df, partial(_put_files, self._uri))

    def write_parquet(
        self, rows: DataFrame, keys: Sequence[str], folder_of: Callable[[tuple], str]
    ) -> int:
        """Write one Parquet file per group of consecutive rows with equal ``keys`` and return the file count.

        ``folder_of`` receives the key values as strings; the files contain the remaining columns. Sort rows by the
        keys within each partition so that a retried task overwrites exactly the files of its first attempt.
        """
        values = rows.drop(*keys)
        keyed_rows = rows.select(
            *[col(key).cast("string") for key in keys], *values.columns
        )
        return _write_in_batches(
            keyed_rows,
            partial(
                _put_tables, self._uri, list(keys), folder_of, values.schema.json()
            ),
        )


def repartition_by_path(listing: DataFrame) -> DataFrame:
    """Repartition a file listing evenly across all cores.

    This also adds a stage boundary. A task that both listed and opened files would hold two Python workers.
    """
    return listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _write_in_batches(rows: DataFrame, write_fn: Callable) -> int:
    """Pass the rows to ``write_fn`` in small batches and sum the file counts it reports."""
    session = with_size_limits(
        rows.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )
    return (
        bind_to_session(session, rows)
        .mapInArrow(write_fn, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _map_io_calls(store: FileSystem, func: Callable, items: Iterable) -> Iterator:
    """Map ``func`` over ``items``, preserving order. Calls run concurrently on object stores to hide latency."""
    return (
        map_concurrently(func, items, _MAX_CONCURRENT_CALLS_PER_TASK)
        if store.type_name in _OBJECT_STORE_TYPES
        else map(func, items)
    )


def map_concurrently(func: Callable, items: Iterable, max_concurrency: int) -> Iterator:
    """Yield ``func(item)`` in input order, running at most ``max_concurrency`` calls ahead of the consumer."""
    with ThreadPoolExecutor(max_concurrency) as pool:
        futures = deque()
        for item in items:
            futures.append(pool.submit(func, item))
            if len(futures) == max_concurrency:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _walk_directories(
    uri: str, wants_files: list[bool], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Descend one level per flag in ``wants_files``, selecting files if it is true and directories otherwise."""
    store, root = FileSystem.from_uri(uri)
    root = root.rstrip("/") + "/"

    def walk(folders: Iterable[str], levels: list[bool]) -> Iterator[FileInfo]:
        children = chain.from_iterable(
            _map_io_calls(store, partial(_list_directory, store), folders)
        )
        matches = (
            entry
            for entry in children
            if entry.is_file == levels[0] and entry.base_name[0] not in "._"
        )
        return (
            walk((entry.path for entry in matches), levels[1:])
            if levels[1:]
            else matches
        )

    entries = walk(
        (root + path for batch in batches for path in batch["path"].to_pylist()),
        wants_files,
    )
    rows = (
        (entry.path.removeprefix(root), entry.size, entry.mtime_ns) for entry in entries
    )
    while chunk := list(islice(rows, _LISTING_BATCH_SIZE)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_LISTING_ARROW_SCHEMA
        )


def _list_directory(store: FileSystem, folder: str) -> Iterable[FileInfo]:
    """List a directory, if it exists. Arrow loads the whole listing at once, so mounted disks are scanned lazily."""

    def scan_in_batches() -> Iterator[FileInfo]:
        with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
            while paths := [
                entry.path.decode() for entry in islice(entries, _LISTING_BATCH_SIZE)
            ]:
                yield from store.get_file_info(paths)

    if store.type_name == "local":
        return scan_in_batches()
    return store.get_file_info(FileSelector(folder.rstrip("/"), allow_not_found=True))


def _read_parquet_files(
    uri: str, columns: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(uri)

    def build_output_batch(
        listing: pa.RecordBatch, chunks: list[pa.RecordBatch], file_indices: list[int]
    ) -> pa.RecordBatch:
        values = pa.Table.from_batches(chunks)
        passthrough = listing.drop_columns("path").take(file_indices)
        arrays = [
            column.combine_chunks() for column in values.columns
        ] + passthrough.columns
        return pa.record_batch(arrays, names=columns.names + passthrough.schema.names)

    for listing in batches:
        chunks, file_indices = [], []
        for file_index, path in enumerate(listing["path"].to_pylist()):
            for chunk in _iter_parquet_batches(store, f"{root}/{path}", columns):
                chunks.append(chunk)
                file_indices += [file_index] * chunk.num_rows
                if (
                    len(file_indices) >= _ROW_BATCH_SIZE
                    or len(chunks) == _FILE_BATCH_SIZE
                ):
                    yield build_output_batch(listing, chunks, file_indices)
                    chunks, file_indices = [], []
        if file_indices:
            yield build_output_batch(listing, chunks, file_indices)


def _iter_parquet_batches(
    store: FileSystem, path: str, columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    with store.open_input_file(path) as source:
        parquet_file = pq.ParquetFile(source, buffer_size=2**16)
        for batch in parquet_file.iter_batches(
            _ROW_BATCH_SIZE, columns=columns.names, use_threads=False
        ):
            if batch.schema != columns:
                arrays_by_name = dict(zip(batch.schema.names, batch.columns))
                arrays = [
                    arrays_by_name.get(field.name, pa.nulls(batch.num_rows)).cast(
                        field.type
                    )
                    for field in columns
                ]
                batch = pa.record_batch(arrays, schema=columns)
            yield batch


def _put_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(uri)

    def write_file(row: dict) -> None:
        with _open_for_replace(store, f"{root}/{row['path']}") as stream:
            stream.write(row["body"])

    for batch in batches:
        yield pa.record_batch(
            {
                "files": [
                    sum(1 for _ in _map_io_calls(store, write_file, batch.to_pylist()))
                ]
            }
        )


def _put_tables(
    uri: str,
    keys: list[str],
    folder_of: Callable[[tuple], str],
    columns: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    file_count = 0
    for key, group in groupby(_slices_by_key(batches, keys), itemgetter(0)):
        slices = map(itemgetter(1), group)
        head = list(islice(slices, 2))
        is_large = len(head) > 1 or head[0].num_rows >= _SMALL_BATCH_ROWS
        options = {
            "store_schema": False,
            "use_dictionary": is_large,
            "write_statistics": is_large,
        }
        path = f"{root}/{folder_of(key)}/part-{partition_id:05}-{file_count}.snappy.parquet"
        with _open_for_replace(store, path) as stream, pq.ParquetWriter(
            stream, head[0].schema, **options
        ) as writer:
            writer.add_key_value_metadata({SPARK_SCHEMA_METADATA_KEY: columns})
            for batch in chain(head, slices):
                writer.write_batch(batch)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _slices_by_key(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        values, offset = batch.drop_columns(keys), 0
        for key, group in groupby(zip(*(batch[name].to_pylist() for name in keys))):
            length = sum(1 for _ in group)
            yield key, values.slice(offset, length)
            offset += length


@contextmanager
def _open_for_replace(store: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that atomically replaces the file at ``path`` when the context exits."""
    write_path = path
    if store.type_name not in _OBJECT_STORE_TYPES:
        folder = posixpath.dirname(path)
        store.create_dir(folder)
        write_path = f"{folder}/.{uuid.uuid4().hex}"
    with store.open_output_stream(
        write_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    if write_path != path:
        store.move(write_path, path)
