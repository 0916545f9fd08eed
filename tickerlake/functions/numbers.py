"""Numeric helpers that give the same result with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, try_divide, when, xxhash64

_INFINITY = float("inf")
_LONG_RANGE = 2.0**63


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive. Uses two comparisons to allow Parquet predicate pushdown."""
    return (value > 0) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def whole_number(value: Column) -> Column:
    """Truncate a value to a bigint. Return null for NaN and values outside the 64-bit range."""
    return when((value >= -_LONG_RANGE) & (value < _LONG_RANGE), value.cast("bigint"))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base``, or null if ``base`` is zero. NaN propagates."""
    return try_divide(value - base, base) * 100


def hash_bucket(num_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
