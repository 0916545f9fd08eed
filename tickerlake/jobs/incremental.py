"""Incrementally update the combined table with new raw records, without a full rebuild."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, trunc, when

from tickerlake import schemas
from tickerlake.operators.combine import (
    prepare_filing_side,
    join_sides,
    prepare_price_side,
    with_ticker_and_source,
)
from tickerlake.sources import files
from tickerlake.sources.partitioned import (
    with_bounded_task_size,
    read_partitions,
    write_partitioned,
)
from tickerlake.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    overwrite_and_reload,
)

log = logging.getLogger(__name__)

GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class IncrementalTable:
    """The combined table at ``<location>/table``, stored alongside its typed source records.

    Duplicate records are preserved, so an increment is identified by name rather than by content. Its records
    are staged under that name, then the affected partitions are recomputed from all staged records for those
    periods; no other period is read. Both steps overwrite, so an interrupted increment is safe to retry.

    The table is partitioned by ``has_filing`` and ``period``, the date truncated to the table's fixed ``grain``.
    Every fetch re-ingests old filings, so this layout avoids rewriting the much larger price-only partitions.
    """

    spark: SparkSession
    location: str
    grain: str = "month"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.location}/table", schemas.COMBINED_SCHEMA
        )

    def apply(self, increment_name: str, prices: DataFrame, filings: DataFrame) -> bool:
        """Apply one increment of raw records. Return False if ``increment_name`` was already applied."""
        files.validate_path_segment(increment_name)
        applied_increments = files.children(self.spark, f"{self.location}/applied")
        if increment_name in applied_increments:
            log.info("Increment %s has already been applied", increment_name)
            return False
        sides = {
            "prices": prepare_price_side(prices),
            "filings": prepare_filing_side(filings),
        }
        increment_periods = set().union(
            *(
                self._keep(side, increment_name, records)
                for side, records in sides.items()
            )
        )
        staged_sides = [
            self._kept(side, records, increment_periods)
            for side, records in sides.items()
        ]
        self._rewrite(
            _get_affected_periods(
                *staged_sides, is_new=~col("increment").isin(applied_increments)
            ),
            *staged_sides,
        )
        files.touch(self.spark, f"{self.location}/applied/{increment_name}")
        return True

    def _period(self) -> Column:
        return col("date") if self.grain == "day" else trunc("date", self.grain)

    def _keep(
        self, side: str, increment_name: str, records: DataFrame
    ) -> set[date | None]:
        """Stage one join side of an increment, partitioned by period, and return the periods written."""
        staged_records = records.withColumns(
            {"period": self._period(), "increment": lit(increment_name)}
        )
        write_partitioned(
            staged_records,
            f"{self.location}/{side}",
            ["period", "increment"],
            replace="partitions",
        )
        return {
            row.period for row in staged_records.select("period").distinct().collect()
        }

    def _kept(
        self, side: str, schema_source: DataFrame, periods: set[date | None]
    ) -> DataFrame:
        """Read one join side's staged records for the given periods, across all increments."""
        schema = f"{schema_source.schema.toDDL()}, period date, increment string"
        return read_partitions(
            self.spark, f"{self.location}/{side}", schema, "period", periods
        )

    def _rewrite(
        self, affected_periods: list[Row], prices: DataFrame, filings: DataFrame
    ) -> None:
        with_filing_filter = _is_in_periods(
            [row.period for row in affected_periods if row.with_filing_changes]
        )
        price_only_filter = _is_in_periods(
            [row.period for row in affected_periods if row.price_only_changes]
        )
        sides = [
            df.filter(with_filing_filter | price_only_filter).drop(
                "period", "increment"
            )
            for df in (prices, filings)
        ]
        combined_rows = (
            with_ticker_and_source(join_sides(*sides))
            .withColumns(
                {
                    "has_filing": col("filing_ticker").isNotNull(),
                    "period": self._period(),
                }
            )
            .filter(
                when(col("has_filing"), with_filing_filter).otherwise(price_only_filter)
            )
            .select(*schemas.COMBINED_COLUMNS, "has_filing", "period")
        )
        partition_sizes = {
            (True, row.period): row.with_filing_rows
            for row in affected_periods
            if row.with_filing_changes
        }
        partition_sizes |= {
            (False, row.period): row.price_only_rows
            for row in affected_periods
            if row.price_only_changes
        }
        table_path = f"{self.location}/table"
        write_partitioned(
            combined_rows,
            table_path,
            ["has_filing", "period"],
            ["ticker", "date"],
            replace="partitions",
            sizes=partition_sizes,
        )
        # Dynamic overwrite skips partitions with no output rows, e.g. when every price now matches a filing.
        for row in affected_periods:
            if row.price_only_changes and not row.price_only_rows:
                overwrite_and_reload(
                    create_empty_df(self.spark, schemas.COMBINED_SCHEMA),
                    f"{table_path}/has_filing=false/period={row.period}",
                )


def _get_affected_periods(
    prices: DataFrame, filings: DataFrame, is_new: Column
) -> list[Row]:
    """Return one row per period with new records, with a change flag and row count for both of its partitions."""
    key_columns = ["period", "ticker", "date"]
    is_price = col("is_price")
    records = prices.select(
        *key_columns, "increment", lit(True).alias("is_price")
    ).union(filings.select(*key_columns, "increment", lit(False)))
    key_stats = records.groupBy(*key_columns).agg(
        bool_or(is_new).alias("touched"),
        count_if(is_price).alias("prices"),
        count_if(~is_price).alias("filings"),
        bool_or(~is_price & ~is_new).alias("had_filing"),
    )
    period_stats = key_stats.groupBy("period").agg(
        expr("bool_or(touched AND filings > 0) AS with_filing_changes"),
        expr(
            "bool_or(touched AND prices > 0 AND NOT had_filing) AS price_only_changes"
        ),
        expr("sum(filings * greatest(prices, 1)) AS with_filing_rows"),
        expr("sum(if(filings = 0, prices, 0)) AS price_only_rows"),
    )
    return with_bounded_task_size(
        period_stats.filter("with_filing_changes OR price_only_changes")
    ).collect()


def _is_in_periods(periods: list[date | None]) -> Column:
    matches_period = col("period").isin([period for period in periods if period])
    return (
        matches_period | col("period").isNull() if None in periods else matches_period
    )
