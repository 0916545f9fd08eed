"""Monitoring for provider calls, since ingestion jobs report success even when those calls fail."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tickerlake.functions.dates import floor_to_hours
from tickerlake.sources.change_log import ChangeLogTable
from tickerlake.sources.partitioned import MergeTable
from tickerlake.streaming.dedupe import deduplicate_stream

INCIDENT_GAP_HOURS = 2

HEALTH_SCHEMA = "feed string, hour_start timestamp_ntz, calls bigint, failures bigint, failure_rate double"
INCIDENTS_SCHEMA = "feed string, symbol string, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint"
_SPANS_TYPE = "array<struct<span:timestamp_ntz,started_at:timestamp_ntz,ended_at:timestamp_ntz,failures:bigint>>"


def track_fetch_health(
    fetches: DataFrame, profiles: DataFrame, pages: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain hourly call and failure counts per feed. A late-arriving call updates its event-time hour."""
    calls = (
        _normalize_calls(fetches, "prices")
        .union(_normalize_calls(profiles, "profiles"))
        .union(_normalize_calls(pages, "filings", "page_id"))
    )
    hourly_stats = (
        deduplicate_stream(calls.drop("symbol"))
        .groupBy("feed", floor_to_hours(col("fetched_at")).alias("hour_start"))
        .agg(count("*").alias("calls"), count_if("failed").alias("failures"))
        .withColumns(
            {
                "failure_rate": col("failures") / col("calls"),
                "day": col("hour_start").cast("date"),
            }
        )
    )

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        MergeTable(
            updates.sparkSession, location, f"{HEALTH_SCHEMA}, day date", "day"
        ).upsert(updates, ["feed", "hour_start"])

    return hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch)


def get_incident_table(spark: SparkSession, location: str) -> ChangeLogTable:
    return ChangeLogTable(
        spark, location, f"{INCIDENTS_SCHEMA}, spans {_SPANS_TYPE}", ["feed", "symbol"]
    )


def track_incidents(
    fetches: DataFrame, pages: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain the incident table by sessionizing failures less than two hours apart, per feed and symbol.

    A session window would either need a watermark or re-emit every incident in every batch. Instead, the
    stream counts failures in tumbling windows (spans) as long as the session gap. All failures in a span belong
    to one incident, so incidents are built by merging spans, with at most twelve per feed and symbol each day.
    """
    calls = _normalize_calls(fetches, "prices").union(
        _normalize_calls(pages, "filings", "page_id")
    )
    spans = (
        deduplicate_stream(calls.filter("failed"))
        .groupBy(
            "feed",
            "symbol",
            floor_to_hours(col("fetched_at"), INCIDENT_GAP_HOURS).alias("span"),
        )
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
        )
    )

    def merge_batch(updates: DataFrame, _batch_id: int) -> None:
        get_incident_table(updates.sparkSession, location).merge(
            updates, _regroup_incidents
        )

    return spans.writeStream.outputMode("update").foreachBatch(merge_batch)


def _normalize_calls(
    df: DataFrame, feed: str, id_column: str = "fetch_id"
) -> DataFrame:
    failed = col("fetch_error").isNotNull().alias("failed")
    return df.select(
        lit(feed).alias("feed"),
        col(id_column).alias("call_id"),
        "symbol",
        "fetched_at",
        failed,
    )


def _regroup_incidents(incidents: DataFrame, changed_spans: DataFrame) -> DataFrame:
    group_keys = ["feed", "symbol"]
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    span_window = Window.partitionBy(*group_keys).orderBy("span")
    session_cutoff = lag("ended_at").over(span_window) + make_dt_interval(
        hours=lit(INCIDENT_GAP_HOURS)
    )
    return (
        incidents.select(*group_keys, inline("spans"))
        .unionByName(changed_spans)
        .repartition(*group_keys)
        # Spans only grow, so the widest bounds and highest count across the stored and updated rows are current.
        .groupBy(*group_keys, "span")
        .agg(*time_bounds, F.max("failures").alias("failures"))
        .withColumn("after_gap", col("started_at") >= session_cutoff)
        .withColumn("incident", count_if("after_gap").over(span_window))
        .groupBy(*group_keys, "incident")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            collect_list(struct("span", "started_at", "ended_at", "failures")).alias(
                "spans"
            ),
        )
    )
