"""Parse raw files and audit their version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    when,
)

from tickerlake.functions import json_text
from tickerlake.functions.binding import evaluate_once
from tickerlake.functions.dates import read_day, read_time
from tickerlake.functions.numbers import whole_number
from tickerlake.functions.slots import ZONES, Zone
from tickerlake.operators.ranking import latest, latest_per_key

VERSION_RECENCY_COLUMNS = ("written_at", "version_id")
OTHER_ZONE = "other"

_READERS = {"string": json_text.as_string, "double": json_text.as_number}


def parse_files(files: DataFrame, zone: Zone, keep_empty: bool = False) -> DataFrame:
    """Explode each file's ``body`` into one row per record, with its ``position`` in the file.

    Missing or wrongly typed fields are null. The symbol comes from the file path rather than the record.
    A file that is neither blank nor a JSON array of objects is flagged ``damaged`` and yields one row with
    null position and fields. A file without records also yields one such row if ``keep_empty`` is set.
    """
    field_types = {
        name: dtype for name, dtype in zone.record.items() if name != "symbol"
    }
    record = col("record")
    parsed = (
        files.withColumn(
            "records", evaluate_once(_parse_records(col("body"), list(field_types)))
        )
        .withColumn("damaged", col("records").isNull())
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumns(
            {
                name: _READERS[dtype](json_text.field(record, name))
                for name, dtype in field_types.items()
            }
        )
        .drop("body", "records", "record")
    )
    return (
        parsed
        if keep_empty
        else parsed.filter(col("damaged") | col("position").isNotNull())
    )


def typed_prices(records: DataFrame) -> DataFrame:
    """Parse ``date`` (renamed to ``bar_time``) and ``fetch_timestamp`` as timestamps, and cast volume to an integer."""
    return records.withColumns(
        {
            "date": read_time(col("date")),
            "volume": whole_number(col("volume")),
            "fetch_timestamp": read_time(col("fetch_timestamp")),
        }
    ).withColumnRenamed("date", "bar_time")


def typed_filings(records: DataFrame) -> DataFrame:
    """Parse ``fetch_timestamp`` as a timestamp and add ``filing_day``, parsed from the ``filing_date`` string."""
    return records.withColumns(
        {
            "filing_day": read_day(col("filing_date")),
            "fetch_timestamp": read_time(col("fetch_timestamp")),
        }
    )


def current_versions(objects: DataFrame) -> DataFrame:
    """Return the latest version of each path."""
    return latest_per_key(objects, ["path"], VERSION_RECENCY_COLUMNS)


def current_files(objects: DataFrame, zone: Zone) -> DataFrame:
    """Return the latest version of each file in a zone, with slot keys parsed from its path."""
    return filter_by_zone(
        current_versions(objects.filter(col("path").startswith(zone.folder))), zone
    )


def filter_by_zone(files: DataFrame, zone: Zone) -> DataFrame:
    """Keep rows whose ``path`` matches the zone's layout and add the parsed slot keys."""
    return files.withColumns(zone.parse_path(col("path"))).filter(
        col("fetch_date").isNotNull()
    )


def record_count(body: Column) -> Column:
    """Return the number of records in a file, or null if it is malformed."""
    return array_size(_parse_records(body, ["symbol"]))


def audit(objects: DataFrame) -> DataFrame:
    """Count files, versions, bytes and records per zone and fetch date.

    Metrics are computed map-side for every version to avoid shuffling file contents.
    """
    version_stats = objects.select(
        "path",
        *VERSION_RECENCY_COLUMNS,
        octet_length("body").alias("bytes"),
        record_count(col("body")).alias("records"),
    )
    file_stats = version_stats.groupBy("path").agg(
        latest(["bytes", "records"], VERSION_RECENCY_COLUMNS).alias("current"),
        count("*").alias("versions"),
    )
    num_records = col("current.records")
    return (
        _with_zone(file_stats)
        .groupBy("zone", "fetch_date")
        .agg(
            count("*").alias("files"),
            F.sum(col("versions") - 1).alias("overwritten"),
            F.sum("current.bytes").alias("bytes"),
            count_if(num_records == 0).alias("empty_files"),
            count_if(num_records.isNull()).alias("damaged_files"),
            coalesce(F.sum(num_records), lit(0)).alias("records"),
        )
    )


def schema_drift(objects: DataFrame) -> DataFrame:
    """Report the frequency and date range of each field and JSON type in current, well-formed files."""
    return (
        _with_zone(current_versions(objects))
        .filter(col("zone") != OTHER_ZONE)
        .select(
            "zone",
            "fetch_date",
            "version_id",
            explode(json_text.parse_records(col("body"))).alias("record"),
        )
        .select("*", explode(json_text.members(col("record"))).alias("field", "value"))
        .groupBy("zone", "field", json_text.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("records"),
            count_distinct("version_id").alias("files"),
            F.min("fetch_date").alias("first_day"),
            F.max("fetch_date").alias("last_day"),
        )
    )


def _parse_records(body: Column, fields: list[str]) -> Column:
    """Parse a file body into an array of records: empty if the body is blank, null if it is malformed."""
    return json_text.parse_records(
        when(btrim(body, lit(" \t\r\n")) == "", "[]").otherwise(body), fields
    )


def _with_zone(files: DataFrame) -> DataFrame:
    fetch_dates = {
        zone.name: zone.parse_path(col("path"))["fetch_date"] for zone in ZONES
    }
    zone_names = [
        when(fetch_date.isNotNull(), name) for name, fetch_date in fetch_dates.items()
    ]
    return files.withColumns(
        {
            "zone": coalesce(*zone_names, lit(OTHER_ZONE)),
            "fetch_date": coalesce(*fetch_dates.values()),
        }
    )
