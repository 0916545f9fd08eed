"""Queries over the filing archive, on its own and joined with prices."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import events, filings, history, profiles
from tickerlake.operators.filings import QUARTERLY_REPORT
from tickerlake.sources.tables import read_table


def filter_filing_type(
    spark: SparkSession, data_dir: str, filing_type: str = QUARTERLY_REPORT
) -> DataFrame:
    """Return the raw filing records that exactly match ``filing_type``."""
    return filings.filter_by_form(_read_raw_filings(spark, data_dir), filing_type)


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per symbol and filing, with first-seen and last-seen dates."""
    return filings.filing_index(_read_raw_filings(spark, data_dir))


def recent_filings(
    spark: SparkSession, data_dir: str, filing_type: str = QUARTERLY_REPORT
) -> DataFrame:
    """Return the ten latest filings of the given type for each symbol."""
    return filings.newest_filings(
        filings.filter_by_form(
            filings.current_filings(_read_raw_filings(spark, data_dir)), filing_type
        )
    )


def filing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's filings by quarter and filing type, including quarters with no filings."""
    return filings.cadence(_load_dated_filings(spark, data_dir))


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to the latest filing of its base form on or before the amendment date."""
    return filings.amendment_links(_load_dated_filings(spark, data_dir))


def filing_discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from a new filing's date to its first fetch, per filing type."""
    return filings.discovery_lag(_read_raw_filings(spark, data_dir))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names each symbol has filed under, with first-seen and last-seen dates and a current flag."""
    return filings.name_history(_read_raw_filings(spark, data_dir))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that share filings and so belong to the same issuer or affiliated issuers."""
    return filings.issuer_groups(_read_raw_filings(spark, data_dir))


def filing_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each filing to the first bar on or after its date, so weekend and holiday filings get a price."""
    return events.next_trading_day(
        filings.current_filings(_read_raw_filings(spark, data_dir)),
        _load_daily_bars(spark, data_dir),
    )


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of mean and mean absolute returns on trading days around filings, by filing type."""
    return events.event_returns(
        _load_dated_filings(spark, data_dir), _load_daily_bars(spark, data_dir)
    )


def bars_with_last_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each daily bar to the company's most recent quarterly or annual report."""
    return events.bars_with_last_report(
        _load_daily_bars(spark, data_dir), _load_dated_filings(spark, data_dir)
    )


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its current profile, latest price and latest filing."""
    current_profiles = profiles.current_profiles(
        read_table(spark, data_dir, "profile_payloads")
    )
    return events.company_snapshot(
        current_profiles,
        _load_daily_bars(spark, data_dir),
        _load_dated_filings(spark, data_dir),
    )


def _read_raw_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_filings")


def _load_dated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.dated_filings(_read_raw_filings(spark, data_dir))


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_bars(read_table(spark, data_dir, "raw_prices"))
