"""Check that each task holds a bounded amount of its input in memory. All file contents are synthetic."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, repeat

from tests.builders import make_index_html, page, make_raw_filing, make_raw_price
from tests.helpers import assert_rows, snapshot_data_files, table
from tickerlake.functions.slots import ZONES
from tickerlake.jobs.incremental import IncrementalTable
from tickerlake.jobs.raw_zone import landed_filings, read_records
from tickerlake.operators.combine import combine
from tickerlake.session import with_size_limits
from tickerlake.sources import combined_table, partitioned, trees
from tickerlake.streaming.inbox import replay
from tickerlake.streaming.ingest import land_filing_stream

MEGABYTE = 2**20


def test_read_task_limits_files_held_in_memory(spark, tmp_path):
    class TrackedBytes(bytes):
        alive = 0

        def __del__(self):
            TrackedBytes.alive -= 1

    def count_live_buffers(_source):
        TrackedBytes.alive += 1
        return TrackedBytes(str(TrackedBytes.alive).encode())

    for i in range(100):
        (tmp_path / str(i)).write_bytes(bytes(MEGABYTE // 4))
    live_count_col = trees.FileTree(spark, str(tmp_path)).read(
        col("id").cast("string"), count_live_buffers, "binary"
    )
    counts = [
        int(count)
        for (count,) in spark.range(0, 100, 1, 1).select(live_count_col).collect()
    ]
    assert len(counts) == 100 and max(counts) <= 8


def test_write_task_receives_file_contents_in_small_batches(
    spark, tmp_path, monkeypatch
):
    original_put_files = trees._put_files

    def check_batch_size(batch):
        if batch.nbytes > 2 * MEGABYTE:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        trees,
        "_put_files",
        lambda uri, batches: original_put_files(uri, map(check_batch_size, batches)),
    )
    body = repeat(lit("x"), MEGABYTE // 4).alias("body")
    files_df = spark.range(0, 40, 1, 1).select(
        col("id").cast("string").alias("path"), body
    )
    assert trees.FileTree(spark, str(tmp_path)).write(files_df) == 40
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [MEGABYTE // 4] * 40


@pytest.mark.parametrize(
    ("chosen", "used"),
    [("1k", "1k"), ("100b", "100b"), ("3KB", "2048"), ("1g", "2048")],
)
def test_size_limit_keeps_smaller_settings_and_leaves_caller_session_unchanged(
    spark, settings, chosen, used
):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({key: chosen})
    assert (
        with_size_limits(spark, {key: 2048}).conf.get(key),
        spark.conf.get(key),
    ) == (used, chosen)


def test_task_receives_large_partition_in_small_batches(spark, tmp_path, monkeypatch):
    original_put_tables = trees._put_tables

    def check_batch_size(batch):
        if batch.nbytes > 2 * MEGABYTE:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        trees,
        "_put_tables",
        lambda *args: original_put_tables(*args[:-1], map(check_batch_size, args[-1])),
    )
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat(string(id), 2000) AS text", "id div 2000 AS part"
    )
    partitioned.write_many_partitions(df, str(tmp_path), ["part"])
    assert df.exceptAll(spark.read.schema(df.schema).parquet(str(tmp_path))).isEmpty()


@pytest.fixture
def task_sizes(settings, monkeypatch):
    """Record the AQE advisory partition size and initial shuffle partition count for each partitioned write."""
    keys = ["advisoryPartitionSizeInBytes", "coalescePartitions.initialPartitionNum"]
    settings({f"spark.sql.adaptive.{keys[0]}": str(1024 * MEGABYTE)})
    recorded_settings = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "partitionBy" in kwargs:
            recorded_settings.append(
                tuple(
                    int(writer._spark.conf.get(f"spark.sql.adaptive.{key}", "1"))
                    for key in keys
                )
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_settings


def test_lookup_table_is_sorted_in_small_tasks(spark, tmp_path, task_sizes):
    df = spark.range(5).selectExpr(
        "id", "string(id) AS ticker", "date('2024-01-01') AS date"
    )
    combined_table.write_by_month_and_bucket(df, str(tmp_path), ticker_buckets=2)
    assert task_sizes == [(16 * MEGABYTE, 200)]


def test_directory_listing_yields_small_batches(tmp_path):
    paths = [f"{directory}/{i}" for directory in "abc" for i in range(900)]
    for path in paths:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).touch()
    batches = list(
        trees._walk_directories(
            tmp_path.as_uri(), [False, True], [pa.record_batch({"path": [""]})]
        )
    )
    assert sorted(
        path for batch in batches for path in batch["path"].to_pylist()
    ) == sorted(paths)
    assert max(batch.num_rows for batch in batches) <= 1000


def test_stream_lands_files_in_small_batches(spark, tmp_path, monkeypatch):
    original_put_files = trees._put_files

    def check_single_file(batch):
        if batch.num_rows > 1:
            raise MemoryError(f"A batch of {batch.num_rows} files")
        return batch

    monkeypatch.setattr(trees, "BATCH_BYTES", 100)
    monkeypatch.setattr(
        trees,
        "_put_files",
        lambda uri, batches: original_put_files(uri, map(check_single_file, batches)),
    )
    pages = table(
        spark,
        "filing_pages",
        [page(n, f"S{n}", "2024-01-06", make_index_html("/1")) for n in range(100)],
    )
    replay({"filing_pages": pages}, land_filing_stream, str(tmp_path), deliveries=1)
    assert landed_filings(spark, str(tmp_path)).count() == 100


def test_incremental_batch_is_stored_and_joined_in_small_tasks(
    spark, tmp_path, task_sizes
):
    prices = table(spark, "raw_prices", [make_raw_price("A", "2024-01-05")])
    filings = table(spark, "raw_filings", [make_raw_filing("A", "2024-01-05")])
    IncrementalTable(spark, str(tmp_path)).apply("first", prices, filings)
    assert task_sizes == [(16 * MEGABYTE, 200)] * 3


@pytest.mark.parametrize("zone", ZONES, ids=lambda zone: zone.name)
def test_raw_file_read_uses_one_python_worker_per_task(spark, tmp_path, capsys, zone):
    read_records(spark, str(tmp_path), zone).explain()
    stages = capsys.readouterr().out.split("Exchange")
    assert (
        max(
            stage.count("MapInArrow") + stage.count("ArrowEvalPython")
            for stage in stages
        )
        == 1
    )


def test_listing_memory_does_not_grow_with_directory_size(tmp_path):
    def measure_peak_bytes(num_entries):
        for i in range(num_entries):
            (tmp_path / f"symbol={i}").mkdir(exist_ok=True)
        batches = trees._walk_directories(
            tmp_path.as_uri(), [False], [pa.record_batch({"path": [""]})]
        )
        tracemalloc.start()
        try:
            assert sum(batch.num_rows for batch in batches) == num_entries
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_dir_peak = measure_peak_bytes(3000)
    large_dir_peak = measure_peak_bytes(30_000)
    assert large_dir_peak < 1.5 * small_dir_peak


def test_incremental_join_output_is_sorted_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "ROWS_PER_TASK", 500, raising=False)
    prices = table(
        spark,
        "raw_prices",
        [
            make_raw_price(symbol, "2024-01-05", float(n))
            for n in range(60)
            for symbol in "AB"
        ],
    )
    filing_rows = [
        make_raw_filing("A", date_str) | {"filing_url": f"/{n}"}
        for n in range(60)
        for date_str in ("2024-01-05", "n/a")
    ]
    filings = table(spark, "raw_filings", filing_rows)
    incremental_table = IncrementalTable(spark, str(tmp_path))
    incremental_table.apply("first", prices, filings)
    assert_rows(incremental_table.read(), combine(prices, filings))
    assert (
        max(
            pq.read_metadata(tmp_path / "table" / path).num_rows
            for path in snapshot_data_files(tmp_path / "table")
        )
        < 600
    )
