"""Upsert newly fetched data into the daily price history and filing index tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, trunc, when

from tickerlake.functions.dates import read_day
from tickerlake.functions.numbers import is_positive, whole_number
from tickerlake.operators.filings import DESCRIPTION_COLUMNS, FILING_KEY
from tickerlake.operators.history import BAR_KEY, with_returns
from tickerlake.operators.ranking import latest, latest_per_key
from tickerlake.sources.change_log import ChangeLogTable
from tickerlake.sources.partitioned import MergeTable
from tickerlake.sources.scratch import materialize

KEPT = "kept"


class PriceHistory:
    """Daily bars and returns, keyed by symbol and date and partitioned by month."""

    SCHEMA = "symbol string, date date, close double, volume bigint, daily_return double, fetch_timestamp timestamp_ntz"
    _VALUES = ("close", "volume", "fetch_timestamp")

    def __init__(self, spark: SparkSession, location: str):
        self._table = MergeTable(spark, location, f"{self.SCHEMA}, month date", "month")

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def create(self, daily_bars: DataFrame) -> None:
        """Overwrite the history with the given daily bars."""
        bars = with_returns(daily_bars).withColumn(
            "volume", whole_number(col("volume"))
        )
        self._table.overwrite(self._in_months(bars))

    def merge(self, provider_bars: DataFrame) -> DataFrame:
        """Upsert new or more recently fetched bars and recompute the affected returns.

        Only month partitions with changed rows are rewritten. Returns the changed rows' keys with an ``action``
        of ``inserted``, ``updated`` or, if only the return changed, ``kept``.
        """
        self._table.finish_stopped_merge()
        valid_bars = provider_bars.filter(is_positive(col("close"))).withColumns(
            {
                "date": col("bar_time").cast("date"),
                "volume": whole_number(col("volume")),
                "fetch_timestamp": col("fetched_at"),
            }
        )
        incoming = latest_per_key(
            valid_bars, BAR_KEY, ["fetched_at", "fetch_id", "bar_time"]
        )
        # Adjacent bars may be in any partition, so read the full history of each fetched symbol.
        existing = self.read().join(
            valid_bars.select("symbol").distinct(), "symbol", "left_semi"
        )
        old, new = col("old"), col("new")
        is_newer = new.isNotNull() & (
            old.fetch_timestamp.isNull() | (new.fetch_timestamp > old.fetch_timestamp)
        )
        merged = (
            existing.select(
                *BAR_KEY,
                struct(*self._VALUES).alias("old"),
                col("daily_return").alias("old_return"),
            )
            .join(
                incoming.select(*BAR_KEY, struct(*self._VALUES).alias("new")),
                list(BAR_KEY),
                "full_outer",
            )
            .withColumn(
                "action",
                when(old.isNull(), "inserted")
                .when(is_newer, "updated")
                .otherwise(KEPT),
            )
            .withColumn("winner", when(is_newer, new).otherwise(old))
            .select(*BAR_KEY, "winner.*", "old_return", "action")
        )
        is_changed = (col("action") != KEPT) | ~col("daily_return").eqNullSafe(
            col("old_return")
        )
        changes = materialize(
            with_returns(merged).filter(is_changed), "history-changes"
        )
        self._table.upsert(self._in_months(changes), BAR_KEY)
        return changes.select(*BAR_KEY, "action")

    def _in_months(self, bars: DataFrame) -> DataFrame:
        return bars.select(
            *BAR_KEY,
            *self._VALUES,
            "daily_return",
            trunc("date", "month").alias("month"),
        )


class FilingIndex:
    """Filings keyed by symbol and URL, with first and last seen dates. A merge writes only changed rows."""

    SCHEMA = (
        "symbol string, filing_url string, company_name string, filing_type string, filing_date date,"
        " first_seen date, last_seen date"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._table = ChangeLogTable(spark, location, self.SCHEMA, FILING_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def create(self, index: DataFrame) -> None:
        """Overwrite the index with the given rows."""
        self._table.overwrite(index)

    def merge(self, page_filings: DataFrame) -> DataFrame:
        """Upsert filings extracted from pages. Pages fetched before ``last_seen`` do not update description columns.

        Returns the incoming keys with an ``action`` of ``inserted`` or ``matched``.
        """
        fetch_date = col("fetched_at").cast("date")
        incoming = (
            page_filings.withColumn("filing_date", read_day(col("filing_date")))
            .groupBy(*FILING_KEY)
            .agg(
                latest(
                    DESCRIPTION_COLUMNS, ["fetched_at", "page_id", "filing_pos"]
                ).alias("new"),
                F.min(fetch_date).alias("new_first"),
                F.max(fetch_date).alias("new_last"),
            )
        )
        is_stale = col("new_last") < col("last_seen")
        values = {
            name: when(is_stale, col(name)).otherwise(col("new")[name])
            for name in DESCRIPTION_COLUMNS
        }
        values |= {
            "first_seen": least("first_seen", "new_first"),
            "last_seen": greatest("last_seen", "new_last"),
        }
        merged_columns = [value.alias(name) for name, value in values.items()]
        # Materializing gives Spark size statistics, so a small batch can filter the index without a shuffle.
        incoming = materialize(incoming, "index-incoming")
        existing = self.read().join(incoming, list(FILING_KEY), "left_semi")
        merged = incoming.join(existing, list(FILING_KEY), "left").select(
            *FILING_KEY,
            *merged_columns,
            (struct(*merged_columns) != struct(*values)).alias("differs"),
            when(col("last_seen").isNull(), "inserted")
            .otherwise("matched")
            .alias("action"),
        )
        changes = materialize(merged, "index-changes")
        if not changes.filter("differs").isEmpty():
            self._table.upsert(changes.filter("differs"))
        return changes.select(*FILING_KEY, "action")


def with_actions(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each row's merge ``action`` to a merged table, defaulting to ``kept``."""
    join_keys = [column for column in actions.columns if column != "action"]
    return df.join(actions, join_keys, "left").fillna({"action": KEPT})
