"""SparkSession helpers. Every job can also run in a session configured by the caller."""

import re
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
RECOMMENDED_SETTINGS = {
    **ROCKSDB_STATE_STORE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tickerlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply any of ``settings`` that are not already set. The original is unchanged.

    Unlike ``newSession``, cloning preserves the caller's settings, temporary views and current database.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        if cloned_session.conf.get(key, None) is None:
            cloned_session.conf.set(key, value)
    return cloned_session


def with_size_limits(spark: SparkSession, limits: Mapping[str, int]) -> SparkSession:
    """Clone the session and cap each size setting in ``limits`` at the given number of bytes."""
    cloned_session = with_default_settings(spark, {})
    for key, limit in limits.items():
        size_match = re.fullmatch(
            r"(\d+)([kmgtp]?)b?",
            (cloned_session.conf.get(key, None) or "").strip().lower(),
        )
        if (
            not size_match
            or not 0
            < int(size_match[1]) * 1024 ** " kmgtp".index(size_match[2] or " ")
            <= limit
        ):
            cloned_session.conf.set(key, str(limit))
    return cloned_session


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
