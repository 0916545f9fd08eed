"""Rebuild the raw zone from its file versions so that no corrupt file reaches the combine job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickerlake.functions.binding import evaluate_once
from tickerlake.functions.json_salvage import salvage_records
from tickerlake.functions.slots import ZONES
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.operators.ranking import latest_per_key
from tickerlake.operators.raw_files import (
    VERSION_RECENCY_COLUMNS,
    current_versions,
    filter_by_zone,
    record_count,
)
from tickerlake.sources.raw_zone import read_slots, write_slots
from tickerlake.sources.scratch import temporary_dir
from tickerlake.sources.tables import overwrite_and_reload

log = logging.getLogger(__name__)


def repair(file_versions: DataFrame, output: str) -> DataFrame:
    """Write a valid copy of each price and filing file under ``output`` and return the action taken per file.

    ``action`` is the first of these that applies:

    * ``kept``: the latest version is valid, even if it has no records;
    * ``restored``: the most recent earlier version that is valid and non-empty is used instead;
    * ``salvaged``: the latest version is truncated, and its complete records are recovered;
    * ``lost``: no file is written, and ``version_id`` is null.

    Corrupt latest versions are written to the table ``<output>/quarantine``. The result is saved to
    ``<output>/repairs``, with ``records`` counted from the written files. Every step overwrites its output,
    so the job is safe to rerun after an interruption.
    """
    spark = file_versions.sparkSession
    is_raw_file = coalesce(
        *(zone.parse_path(col("path"))["fetch_date"] for zone in ZONES)
    ).isNotNull()
    raw_versions = file_versions.filter(is_raw_file).select(
        "path", *VERSION_RECENCY_COLUMNS, "body"
    )
    with temporary_dir(spark, "repair") as temp_dir:
        is_valid = record_count(col("body")).isNotNull()
        latest_versions = overwrite_and_reload(
            current_versions(raw_versions).withColumn("is_sound", is_valid),
            f"{temp_dir}/latest",
        )
        corrupt_files = overwrite_and_reload(
            latest_versions.filter("NOT is_sound").drop("is_sound"),
            f"{output}/quarantine",
        )
        valid_files = latest_versions.filter("is_sound").select(
            "path", lit("kept").alias("action"), "version_id", "body"
        )
        repair_plan = valid_files.union(
            overwrite_and_reload(
                _find_replacements(corrupt_files, raw_versions),
                f"{temp_dir}/replacements",
            )
        )
        file_count = sum(
            write_slots(
                filter_by_zone(repair_plan.filter("action <> 'lost'"), zone),
                output,
                zone,
            )
            for zone in ZONES
        )
        log.info("Wrote %d sound files under %s", file_count, output)

        prices, filings = (
            read_slots(spark, output, zone).select(
                zone.path(col("symbol")).alias("path"), "body"
            )
            for zone in ZONES
        )
        record_counts = prices.union(filings).select(
            "path", record_count(col("body")).cast("long").alias("records")
        )
        return overwrite_and_reload(
            repair_plan.drop("body")
            .join(record_counts, "path", "left")
            .fillna(0, "records"),
            f"{output}/repairs",
        )


def _find_replacements(corrupt_files: DataFrame, raw_versions: DataFrame) -> DataFrame:
    """Find replacements, parsing only corrupt files' versions and salvaging in Python only if none is usable."""
    candidate_versions = skew_splittable_join(
        raw_versions, corrupt_files.select("path"), ["path"], "left_semi"
    )
    usable_versions = candidate_versions.withColumn(
        "records", evaluate_once(record_count(col("body")))
    ).filter("records > 0")
    previous_version = struct("version_id", "body").alias("old")
    latest_usable_versions = latest_per_key(
        usable_versions, ["path"], VERSION_RECENCY_COLUMNS
    ).select("path", previous_version)
    is_restored = col("old").isNotNull()
    is_salvaged = record_count(col("saved")) > 0
    return (
        corrupt_files.join(latest_usable_versions, "path", "left")
        .withColumn("saved", salvage_records(when(~is_restored, col("body"))))
        .select(
            "path",
            when(is_restored, "restored")
            .when(is_salvaged, "salvaged")
            .otherwise("lost")
            .alias("action"),
            when(is_restored, col("old.version_id"))
            .when(is_salvaged, col("version_id"))
            .alias("version_id"),
            coalesce("old.body", "saved").alias("body"),
        )
    )
