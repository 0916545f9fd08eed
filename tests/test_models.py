import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import assert_rows, day, collect_dicts, make_df, load, run_sql
from tickerlake.functions.numbers import is_finite
from tickerlake.models import anomalies, clusters, factor, sectors, volume
from tickerlake.operators import history
from tickerlake.plans import learned, prices_sql
from tickerlake.sources.tables import read_table

BARS_SCHEMA = (
    "symbol string, date date, close double, high double, low double, volume double"
)
START_DATE = day("2024-01-01")


def build_returns_matrix(data_dir):
    """Return a date-by-symbol matrix of daily returns for symbols with at least 30 returns."""
    returns = run_sql(data_dir, prices_sql.FULL_HISTORY_RETURNS).to_pandas()
    return returns.pivot(index="date", columns="symbol", values="daily_return").dropna(
        axis=1, thresh=30
    )


@pytest.mark.parametrize(
    "matrix_cells", [factor.MATRIX_CELLS, 10_000], ids=["one pass", "iterated"]
)
def test_market_factor_matches_leading_singular_vector(spark, data_dir, matrix_cells):
    returns = build_returns_matrix(data_dir).dropna(how="all")
    matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    scores = left_vectors[:, 0] * np.sign(left_vectors[:, 0] @ matrix.sum(axis=1))
    explained_variance_ratio = float(singular_values[0] ** 2 / (matrix**2).sum())
    bars = history.daily_bars(read_table(spark, data_dir, "raw_prices"))
    result = factor.market_factor(bars, matrix_cells=matrix_cells)
    assert_rows(
        result,
        [
            (*row, explained_variance_ratio)
            for row in zip(
                returns.index, returns.count(axis=1).tolist(), scores.tolist()
            )
        ],
    )


def test_market_factor_raises_when_not_converged(spark, data_dir):
    bars = history.daily_bars(read_table(spark, data_dir, "raw_prices"))
    with pytest.raises(factor.NoDominantFactor):
        factor.market_factor(bars, matrix_cells=1_000, max_passes=2)


def test_high_within_cluster_variance_logs_warning(spark, caplog):
    rows = [(f"S{i}", float(i % 10), float(i // 10)) for i in range(100)]
    clusters.cluster_symbols(
        make_df(spark, "symbol string, typical_move double, log_volume double", rows),
        clusters=2,
    )
    assert [
        record.levelname for record in caplog.records if "variation" in record.message
    ] == ["WARNING"]


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = learned.symbol_clusters(spark, data_dir).toArrow().to_pandas()
    assert_rows(
        zip(result.symbol, result.typical_move),
        build_returns_matrix(data_dir).abs().median().items(),
    )
    points = result[list(clusters.FEATURES)] / result[list(clusters.FEATURES)].std(
        ddof=0
    )
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        assigned_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


def test_clustering_ignores_constant_feature_and_input_partitioning(spark):
    rows = [(f"S{i}", 1.0, random.Random(i).random()) for i in range(200)]
    features = make_df(
        spark, "symbol string, typical_move double, log_volume double", rows
    )
    assert_rows(
        clusters.cluster_symbols(features.repartition(7)),
        clusters.cluster_symbols(features.coalesce(1)),
    )
    assert clusters.cluster_symbols(features.limit(1)).first().cluster == 0


def test_cluster_features_skip_invalid_volumes(spark):
    volumes = {"A": [math.e - 1, 0.0, -5.0, math.nan, math.inf, None], "B": [None] * 6}
    rows = [
        (s, START_DATE + timedelta(n), 2.0**n, None, None, v)
        for s in volumes
        for n, v in enumerate(volumes[s])
    ]
    features = clusters.symbol_features(
        make_df(spark, BARS_SCHEMA, rows), min_returns=5
    )
    assert_rows(features, [("A", 100.0, 0.5), ("B", 100.0, 0.0)])


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_forecast_beats_naive_baseline_on_holdout(spark, request, folder):
    errors = volume.forecast_errors(
        learned.volume_forecast(spark, request.getfixturevalue(folder))
    ).first()
    assert errors.forecasts > 500
    assert errors.model_error <= 0.95 * errors.baseline_error


def test_forecast_covers_all_holdout_bars_with_enough_history(spark, data_dir):
    volumes = {
        record["record_id"]: record["volume"] for record in load(data_dir, "raw_prices")
    }
    history_by_symbol = defaultdict(list)
    expected = []
    for bar in run_sql(data_dir, prices_sql.DAILY_BARS).sort_by("date").to_pylist():
        if 0 < (volumes[bar["record_id"]] or 0) < math.inf:
            log_volume = math.log(volumes[bar["record_id"]])
            prior_log_volumes = history_by_symbol[bar["symbol"]]
            if bar["date"] >= day("2024-06-01") and len(prior_log_volumes) >= 5:
                expected.append(
                    (
                        bar["symbol"],
                        bar["date"],
                        log_volume,
                        prior_log_volumes[-1],
                        True,
                    )
                )
            prior_log_volumes.append(log_volume)
    forecasts = learned.volume_forecast(spark, data_dir)
    assert_rows(
        forecasts.withColumn("predicted", is_finite(col("predicted"))), expected
    )


@pytest.mark.parametrize(
    "holdout_after", [30, 0], ids=["trained", "nothing to learn from"]
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, holdout_after):
    rng = random.Random(6)
    bars = make_df(
        spark,
        BARS_SCHEMA,
        [
            ("A", START_DATE + timedelta(n), 1.0, None, None, rng.uniform(10, 99))
            for n in range(50)
        ],
    )
    change_date = START_DATE + timedelta(40)
    modified_bars = bars.withColumn(
        "volume", when(col("date") >= change_date, 1e9).otherwise(col("volume"))
    )
    original_forecast, modified_forecast = (
        volume.forecast_volume(df, START_DATE + timedelta(holdout_after))
        for df in (bars, modified_bars)
    )
    assert original_forecast.dropna().count() == 50 - max(
        holdout_after, volume.MIN_EARLIER_BARS
    )
    assert_rows(
        *[
            df.where(col("date") <= change_date).drop("actual")
            for df in (original_forecast, modified_forecast)
        ]
    )


def test_sector_classifier_holdout_accuracy(spark, large_data_dir):
    predictions = learned.sector_classifier(spark, large_data_dir)
    assert predictions.where("split = 'train'").count() >= 200
    assert sectors.held_out_accuracy(predictions).first().accuracy >= 0.75


def test_classifier_fits_on_training_rows_only(spark):
    # Synthetic summaries. Rows with a fetch_id divisible by five are held out.
    rows = [
        ("A", 1, "Fuels", "It drills wells."),
        ("B", 2, "Medicine", "It makes vaccines."),
        ("C", -5, "Secret", "Vaccines!"),
        ("D", 10, None, "WELLS"),
        ("E", 3, "Fuels", ""),
        ("F", 4, "Fuels", None),
    ]
    profiles = make_df(
        spark, "symbol string, fetch_id bigint, sector string, summary string", rows
    )
    assert_rows(
        sectors.classify_sectors(profiles).drop("sector"),
        [
            ("A", "train", "Fuels"),
            ("B", "train", "Medicine"),
            ("C", "test", "Medicine"),
            ("D", "unlabelled", "Fuels"),
        ],
    )
    for labelled_symbol, expected_sector in (("A", "Fuels"), ("C", None)):
        predictions = sectors.classify_sectors(
            profiles.where(col("symbol").isin(labelled_symbol, "D"))
        )
        assert_rows(predictions.select("predicted_sector"), [(expected_sector,)] * 2)


def test_classifier_handles_many_classes_and_large_vocabulary(spark):
    # Synthetic summaries: 501 sectors with one unique word each, ranked below 66,000 more frequent words.
    common_words = " ".join(f"common{i}" for i in range(66_000))
    rows = [(f"C{i}", 1, "Wordy", common_words) for i in range(2)]
    rows += [
        (f"{fetch_id}{n}", fetch_id, f"Sector {n}", f"rare{n}")
        for n in range(501)
        for fetch_id in (1, 5)
    ]
    predictions = sectors.classify_sectors(
        make_df(
            spark, "symbol string, fetch_id bigint, sector string, summary string", rows
        )
    )
    assert_rows(sectors.held_out_accuracy(predictions), [(501, 1.0)])


def test_classifies_injected_anomalies(spark):
    rng = random.Random(7)
    level_shifts = {40: 0.5, 60: 1.15, 80: 0.85}
    rows, level = [], 100.0
    for offset in range(120):
        level *= level_shifts.get(offset, 1) * rng.uniform(0.99, 1.01)
        close = level * 100 if offset in (0, 20, 119) else level
        high, low = (close - 1, close + 1) if offset == 100 else (close + 1, close - 1)
        rows.append(
            (
                "A",
                START_DATE + timedelta(offset),
                close,
                high,
                low,
                rng.uniform(900, 1100),
            )
        )
    rows.append(("NEW", START_DATE, 1.0, None, math.nan, None))
    filings = make_df(
        spark,
        "symbol string, filing_date date",
        [("A", START_DATE + timedelta(n)) for n in (10, 59)],
    )
    scored = collect_dicts(
        anomalies.score_bars(make_df(spark, BARS_SCHEMA, rows), filings)
    )
    flagged = {
        (row["date"] - START_DATE).days: row["verdict"]
        for row in scored
        if row["verdict"] != "normal"
    }
    assert flagged == {
        40: "split",
        60: "filing_move",
        80: "unexplained",
    } | dict.fromkeys([0, 20, 100, 119], "glitch")
    assert len(scored) == len(rows)
    assert all(
        (row["score"] >= anomalies.ANOMALY_THRESHOLD) == (row["verdict"] != "normal")
        for row in scored
    )


def test_classifies_multi_day_glitches_and_filing_day_jumps(spark):
    rng = random.Random(8)
    price_drop_day = 60
    restated_split_day = 85
    volume_split_day = 110
    glitch_days = [0, 1, 20, 21, 40, 41, 42, 137, 138, 139]
    rows, level = [], 100.0
    for offset in range(140):
        level *= {
            price_drop_day: 0.66,
            restated_split_day: 0.5,
            volume_split_day: 0.5,
        }.get(offset, 1) * rng.uniform(0.99, 1.01)
        volume = rng.uniform(900, 1100) * (2 if offset >= volume_split_day else 1)
        rows.append(
            (
                "A",
                START_DATE + timedelta(offset),
                level * (100 if offset in glitch_days else 1),
                None,
                None,
                volume,
            )
        )
    event_rows = [
        ("A", START_DATE + timedelta(offset))
        for offset in (price_drop_day, restated_split_day, volume_split_day)
    ]
    filings = make_df(spark, "symbol string, filing_date date", event_rows)
    restated = make_df(spark, BARS_SCHEMA, event_rows[1:2])
    scored = collect_dicts(
        anomalies.score_bars(make_df(spark, BARS_SCHEMA, rows), filings, restated)
    )
    verdicts = {(row["date"] - START_DATE).days: row["verdict"] for row in scored}
    assert (
        sorted(offset for offset in verdicts if verdicts[offset] == "glitch")
        == glitch_days
    )
    assert [
        verdicts[offset]
        for offset in (price_drop_day, restated_split_day, volume_split_day)
    ] == ["filing_move", "split", "split"]


def test_all_bars_have_finite_scores_and_most_are_normal(spark, data_dir):
    scored = collect_dicts(learned.bar_anomaly_scores(spark, data_dir))
    assert len(scored) == run_sql(data_dir, prices_sql.DAILY_BARS).num_rows
    assert all(math.isfinite(row["score"]) for row in scored)
    assert sum(row["verdict"] == "normal" for row in scored) > 0.9 * len(scored)


@pytest.mark.parametrize(
    "query", [learned.market_factor, learned.symbol_clusters, learned.sector_classifier]
)
def test_empty_tables(spark, empty_data_dir, query):
    assert_rows(query(spark, empty_data_dir), [])
