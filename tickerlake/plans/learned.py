"""Models trained on the archive. Those evaluated on a holdout set log their metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.models import anomalies, clusters, factor, sectors, volume
from tickerlake.operators import filings, history, profiles, splits
from tickerlake.sources.tables import read_table

log = logging.getLogger(__name__)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant common factor from all symbols' returns as a daily series."""
    return factor.market_factor(_load_daily_bars(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility and liquidity."""
    return clusters.cluster_symbols(
        clusters.symbol_features(_load_daily_bars(spark, data_dir))
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast each symbol's next daily volume over the holdout period."""
    forecasts = volume.forecast_volume(_load_daily_bars(spark, data_dir), holdout_from)
    log.info("Volume forecast: %s", volume.forecast_errors(forecasts).first().asDict())
    return forecasts


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from business summaries to impute missing profile sectors."""
    current_profiles = profiles.current_profiles(
        read_table(spark, data_dir, "profile_payloads"), with_summary=True
    )
    predictions = sectors.classify_sectors(current_profiles)
    log.info(
        "Sector classifier: %s", sectors.held_out_accuracy(predictions).first().asDict()
    )
    return predictions


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily bar's anomaly score and flag whether a data error, split or filing is the likely cause."""
    dated_filings = filings.dated_filings(read_table(spark, data_dir, "raw_filings"))
    basis_breaks = splits.detect_basis_breaks(
        read_table(spark, data_dir, "raw_prices")
    ).filter("is_break")
    return anomalies.score_bars(
        _load_daily_bars(spark, data_dir), dated_filings, basis_breaks
    )


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_bars(read_table(spark, data_dir, "raw_prices"))
