"""Raw zone partition layout: one JSON file per slot, a partition keyed by symbol and fetch time."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    hour,
    lit,
    lpad,
    octet_length,
    regexp_extract,
)

from tickerlake import schemas
from tickerlake.functions.dates import read_day

_SYMBOL_PARTITION_PREFIX = "symbol="
_MAX_NAME_BYTES = 255


@dataclass(frozen=True)
class Zone:
    """The directory layout and record schema of one raw zone dataset."""

    name: str
    folder: str
    file_name: str
    hourly: bool
    record: Mapping[str, str]

    @property
    def keys(self) -> list[str]:
        """The partition columns that identify a slot."""
        return (
            ["symbol", "fetch_date", "hour"]
            if self.hourly
            else ["symbol", "fetch_date"]
        )

    def slot_of(self, fetched_at: Column) -> dict[str, Column]:
        """Derive a slot's time partition columns from the fetch timestamp."""
        time_columns = {"fetch_date": fetched_at.cast("date"), "hour": hour(fetched_at)}
        return {key: time_columns[key] for key in self.keys[1:]}

    def symbol_folder(self, symbol: Column) -> Column:
        return concat(lit(f"{self.folder}/{_SYMBOL_PARTITION_PREFIX}"), symbol)

    def path(self, symbol: Column) -> Column:
        """Build the file path from a symbol and the row's time partition columns."""
        parts = [
            self.symbol_folder(symbol),
            lit("/date="),
            col("fetch_date").cast("string"),
        ]
        if self.hourly:
            parts += [lit("/hour="), lpad(col("hour").cast("string"), 2, "0")]
        return concat(*parts, lit(f"/{self.file_name}"))

    def parse_path(self, path: Column) -> dict[str, Column]:
        """Extract the slot keys from a path. ``fetch_date`` is null unless the path is a file in this zone."""
        hour_pattern = r"/hour=([01]\d|2[0-3])" if self.hourly else ""
        pattern = rf"^{self.folder}/symbol=([^/]+)/date=(\d{{4}}-\d\d-\d\d){hour_pattern}/{re.escape(self.file_name)}\z"
        keys = {
            "symbol": regexp_extract(path, pattern, 1),
            "fetch_date": read_day(regexp_extract(path, pattern, 2)),
        }
        if self.hourly:
            keys["hour"] = regexp_extract(path, pattern, 3).try_cast("int")
        return keys


# Directory and file names shared by all raw zone readers and writers.
PRICES = Zone(
    "prices", "raw/market_data", "data.json", True, schemas.PRICE_RECORD_FIELDS
)
FILINGS = Zone(
    "filings",
    "raw/company_financials",
    "filings.json",
    False,
    schemas.FILING_RECORD_FIELDS,
)
ZONES = (PRICES, FILINGS)


def can_name_folder(symbol: Column) -> Column:
    """Check whether a symbol is valid in a partition directory name. Symbols are never escaped."""
    return symbol.rlike(r"^[^/\x00]+\z") & (
        octet_length(symbol) <= _MAX_NAME_BYTES - len(_SYMBOL_PARTITION_PREFIX)
    )
