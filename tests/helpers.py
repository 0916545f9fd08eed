"""Helpers for building small test tables and comparing results as multisets of rows."""

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickerlake import schemas

NAN = float("nan")
INF = float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point in a job."""


def stop(*_args, **_options):
    raise SimulatedCrash


def day(text):
    return date.fromisoformat(text)


def parse_datetime(text):
    return datetime.fromisoformat(text)


def make_arrow_table(name, records):
    """Build the named input table from dicts as an Arrow table. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), _parse_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )


def table(spark, name, records):
    return spark.createDataFrame(
        make_arrow_table(name, records), schemas.TABLE_SCHEMAS[name]
    )


def write_table(data_dir, name, records):
    pq.write_table(make_arrow_table(name, records), f"{data_dir}/{name}.parquet")


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[data_type])}),
        f"value {data_type}",
    )
    return df.select(function(df.value).alias("result")).toArrow()["result"].to_pylist()


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. The schema must contain only primitive types."""
    fields = _parse_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    actual_cols, expected_cols = (
        [(field.name, field.type) for field in result.schema]
        for result in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"got columns {actual_cols}, wanted {expected_cols}"
    assert_rows(actual.to_pylist(), expected.to_pylist())


def assert_rows(actual, expected):
    """Assert that rows match, ignoring order. NaN equals NaN, and other floats are compared with a tolerance."""
    actual, expected = (
        Counter(_normalize_value(row) for row in _collect_if_dataframe(rows))
        for rows in (actual, expected)
    )
    unexpected = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
    for row, expected_row in zip(unexpected, missing):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, wanted {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_data_files(directory):
    """Map each non-hidden file under a directory to its modification time, so that rewrites can be detected."""
    paths = [
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    ]
    data_files = [
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    ]
    return {
        str(path): (Path(directory) / path).stat().st_mtime_ns for path in data_files
    }


def _parse_arrow_schema(schema):
    return pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema.split(","))
        ]
    )


def _collect_if_dataframe(rows):
    return collect_dicts(rows) if hasattr(rows, "toArrow") else rows


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return "<NaN>" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
