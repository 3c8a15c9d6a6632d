"""Test models against brute-force reference implementations and check accuracy on held-out bars."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    FileStreamHarness,
    assert_same_rows,
    at,
    bar,
    connect_duckdb,
    make_dataframe,
    to_pandas,
    load_returns,
    to_unit_vectors,
    values,
)
from tickloom.models.clusters import cluster_profiles
from tickloom.models.factors import compute_factor_loadings
from tickloom.models.forecast import forecast_volumes, warn_of_anomalies
from tickloom.models.regimes import label_regimes
from tickloom.plans import learning, shared_sql
from tickloom.schemas import BAR_SCHEMA, BAR_KEY
from tickloom.sources.tables import load
from tickloom.streaming.monitors import AdaptiveScorer


def log_error(predicted: pd.Series, actual: pd.Series) -> float:
    return np.sqrt(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic bars where each stock group has high volume and volatility in a different 15-minute slot."""
    rng = np.random.default_rng(8)
    bars = [
        bar(
            at("10:00", day) + timedelta(minutes=minute),
            volume=int(
                (3000 if minute // 15 == stock % 4 else 1000) * rng.lognormal(0, 0.4)
            ),
            closed=100 + rng.normal(0, 0.8 if minute // 15 == stock % 4 else 0.2),
            symbol=f"{stock % 4}-{stock}",
            exchange=[None, "", "NSE"][stock % 3],
        )
        for stock in range(12)
        for day in range(2, 7)
        for minute in range(60)
        if rng.random() < 0.9
    ]
    edge_cases = [
        bar(at("10:30", 6), 2**40, symbol="2-new"),
        *(bar(at("10:00", day), 0, symbol="") for day in (2, 6)),
    ]
    return make_dataframe(spark, bars + edge_cases, BAR_SCHEMA)


def test_volume_forecast_learns_synthetic_daily_pattern(planted):
    result = to_pandas(forecast_volumes(planted))
    assert log_error(result["predicted_volume"], result["total_volume"]) < 0.45


def test_early_warning_learns_synthetic_high_volatility_periods(planted):
    result = to_pandas(warn_of_anomalies(planted))
    assert area_under_curve(result["probability"], result["anomaly_follows"]) > 0.8


@pytest.mark.parametrize(
    "is_jumpy",
    ["symbol = '0'", "symbol = '0' AND minute = 1", "symbol != '0' OR minute > 6"],
)
def test_early_warning_handles_separable_and_imbalanced_classes(spark, is_jumpy):
    bars = spark.range(6000).selectExpr(
        "string(id % 3) AS symbol",
        "'NSE' AS exchange",
        "id div 3 AS minute",
        "timestamp_seconds(minute * 60) AS window_start",
        f"IF({is_jumpy}, 2D, 0D) AS price_change_pct",
        "100L AS total_volume",
        "1L AS tick_count",
    )
    result = to_pandas(warn_of_anomalies(bars))
    assert result["probability"].between(0, 1).all()
    assert (result["probability"] - result["anomaly_follows"]).abs().mean() < 0.02


def test_profile_clusters_recover_synthetic_groups(planted):
    assignments = set(
        values(cluster_profiles(planted).members, "left(symbol, 1)", "cluster_no")
    )
    assert len(assignments) == 4 and {cluster for _, cluster in assignments} == {
        0,
        1,
        2,
        3,
    }


def test_volume_forecast_covers_last_date(spark, data_dir):
    result = learning.volume_forecast(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT symbol, exchange, window_start, total_volume,
                   lag(total_volume) OVER ({shared_sql.BY_LISTING}) AS previous_volume
            FROM minute_bars
            QUALIFY previous_volume IS NOT NULL AND window_start::DATE = max(window_start::DATE) OVER ()"""
    )
    assert_same_rows(result.drop("predicted_volume"), expected.to_arrow_table())
    assert all(0 <= volume < np.inf for volume in values(result, "predicted_volume"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecast_beats_previous_volume_baseline(spark, data_root, scale):
    result = to_pandas(learning.volume_forecast(spark, str(data_root / scale)))
    actual = result["total_volume"]
    assert log_error(result["predicted_volume"], actual) <= 0.9 * log_error(
        result["previous_volume"], actual
    )


def test_early_warning_labels(spark, data_dir):
    result = learning.anomaly_early_warning(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT symbol, exchange, window_start, count(anomaly_type) OVER ahead > 0 AS anomaly_follows
            FROM {shared_sql.SCORED_BARS}
            WINDOW ahead AS ({shared_sql.BY_LISTING}
                             RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 5 MINUTE FOLLOWING)
            QUALIFY window_start::DATE = max(window_start::DATE) OVER ()"""
    )
    assert_same_rows(result.drop("probability"), expected.to_arrow_table())
    assert all(0 <= probability <= 1 for probability in values(result, "probability"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_early_warning_meets_minimum_auc_on_held_out_bars(spark, data_root, scale):
    result = to_pandas(learning.anomaly_early_warning(spark, str(data_root / scale)))
    assert area_under_curve(result["probability"], result["anomaly_follows"]) >= 0.65


@pytest.mark.parametrize(
    ("model", "prediction", "unchanged"),
    [
        (forecast_volumes, "predicted_volume", "<"),
        (warn_of_anomalies, "round(probability, 6)", "<="),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, data_root, model, prediction, unchanged
):
    bars = load(spark, str(data_root / "sf0.001"), "minute_bars")
    cutoff = f"timestamp_seconds({bars.selectExpr('unix_seconds(max(window_start))').first()[0] - 900})"
    perturbed_bars = bars.selectExpr(
        *(
            (
                name
                if name in (*BAR_KEY, "window_end")
                else f"IF(window_start {unchanged} {cutoff}, 1, 9) * {name} {name}"
            )
            for name in BAR_SCHEMA.names
        )
    )
    original_predictions, perturbed_predictions = (
        model(history)
        .where(f"window_start <= {cutoff}")
        .selectExpr(*BAR_KEY, prediction)
        for history in (bars, perturbed_bars)
    )
    assert not original_predictions.isEmpty()
    assert_same_rows(original_predictions, perturbed_predictions)


def test_profile_clusters_have_low_within_cluster_variance(spark, sample_dir):
    volumes = (
        connect_duckdb(sample_dir)
        .sql(
            """SELECT symbol, hour(window_start) * 4 + minute(window_start) // 15 AS slot, sum(total_volume) AS volume
           FROM minute_bars GROUP BY ALL"""
        )
        .df()
        .pivot(index="symbol", columns="slot", values="volume")
        .fillna(0)
    )
    volumes = volumes[volumes.sum(axis=1) > 0]
    profiles = volumes.div(volumes.sum(axis=1), axis=0)
    result = (
        to_pandas(learning.symbol_profile_clusters(spark, sample_dir))
        .set_index("symbol")
        .sort_index()
    )

    assert result["total_volume"].to_dict() == volumes.sum(axis=1).to_dict()
    assert set(result["cluster_no"]) == {0, 1, 2, 3}
    centroids = profiles.groupby(result["cluster_no"]).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(result["distance"]) == pytest.approx(
        list(distances[range(len(result)), result["cluster_no"]])
    )
    assert (distances.argmin(axis=1) == result["cluster_no"]).mean() >= 0.95
    assert (
        result["distance"].sum()
        <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    times = {"A": "10:00", "B": "10:01", "C": "11:00", "D": "11:05", "E": "11:10"}
    bars = [bar(time, symbol=symbol) for symbol, time in times.items()] + [
        bar("12:00", 0, symbol="IDLE")
    ]
    clustering = cluster_profiles(make_dataframe(spark, bars, BAR_SCHEMA))
    assert values(clustering.members, "symbol", "distance") == [
        (symbol, 0) for symbol in times
    ]
    assert values(clustering.centres, "cluster_no") == [0, 1]
    assert values(
        clustering.centres, "symbols", "array_position(mean_profile, 1) - 1"
    ) == [(2, 40), (3, 44)]


def test_multivariate_outliers_match_numpy(spark, data_dir):
    bars = (
        connect_duckdb(data_dir)
        .sql(
            """SELECT symbol, exchange, window_start, window_start::DATE = max(window_start::DATE) OVER () AS is_test,
                  [price_change_pct, (high_price - low_price) / open_price * 100,
                   ln(1 + total_volume), ln(tick_count)] AS features
           FROM minute_bars ORDER BY ALL"""
        )
        .df()
    )
    models = {
        symbol: (
            features.mean(axis=0),
            np.linalg.inv(np.cov(features.T) + 1e-4 * np.eye(4)),
        )
        for symbol, rows in bars[~bars["is_test"]].groupby("symbol")
        if len(features := np.stack(rows["features"])) >= 30
    }

    def compute_squared_mahalanobis(row) -> float:
        if row.symbol not in models:
            return np.nan
        mean, inverse_covariance = models[row.symbol]
        return (row.features - mean) @ inverse_covariance @ (row.features - mean)

    expected = np.array(
        [compute_squared_mahalanobis(row) for row in bars[bars["is_test"]].itertuples()]
    )
    result = to_pandas(learning.multivariate_outliers(spark, data_dir)).sort_values(
        list(BAR_KEY)
    )
    np.testing.assert_allclose(result["score"], expected, rtol=1e-7, atol=1e-9)
    assert list(result["is_outlier"]) == list(expected >= 25)


def assert_first_principal_direction(
    result: pd.DataFrame, returns: pd.DataFrame
) -> None:
    vectors = to_unit_vectors(returns)
    result = result.set_index("symbol")
    assert (
        result["return_count"].to_dict()
        == returns["symbol"].value_counts()[vectors.index].to_dict()
    )
    loadings = result["loading"][vectors.index]
    assert (loadings**2).sum() == pytest.approx(1, abs=1e-9) and loadings.sum() >= 0
    explained_variance_ratio = ((loadings @ vectors) ** 2).sum() / len(vectors)
    assert list(result["explained_share"]) == pytest.approx(
        [explained_variance_ratio] * len(result), rel=1e-9
    )
    assert explained_variance_ratio >= 0.99 * np.linalg.norm(vectors, ord=2) ** 2 / len(
        vectors
    )


def test_factor_loadings(spark, data_dir):
    result = to_pandas(learning.market_factor_loadings(spark, data_dir))
    assert_first_principal_direction(result, load_returns(data_dir))


def test_factor_is_recovered_when_half_the_loadings_are_negative(spark):
    rng = np.random.default_rng(2)
    factor = rng.normal(size=60)
    returns = pd.DataFrame(
        (f"S{stock}", minute, value)
        for stock in range(20)
        for minute, value in enumerate((-1) ** stock * factor + rng.normal(size=60))
    ).set_axis(["symbol", "minute", "log_return"], axis=1)
    assert_first_principal_direction(
        to_pandas(compute_factor_loadings(spark.createDataFrame(returns))), returns
    )


def garch(returns, alpha, beta):
    """Return the loss and next variance from the GARCH(1,1) recursion. `alpha` and `beta` may be arrays."""
    long_run_variance = variance = np.mean(np.square(returns))
    loss = 0
    for r in returns:
        loss = loss + np.log(variance) + r * r / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return loss / len(returns), variance


def test_volatility_forecast_matches_reference_garch(spark, data_dir):
    series = connect_duckdb(data_dir).sql(
        f"""SELECT symbol, exchange, list(r ORDER BY window_start) FROM {shared_sql.RETURNS}
            GROUP BY symbol, exchange HAVING count(*) >= 50 AND max(abs(r)) > 0"""
    )
    returns = {
        (symbol, exchange): history for symbol, exchange, history in series.fetchall()
    }
    param_grid = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20) if a + b < 20]
    ).T
    for row in learning.volatility_forecast(spark, data_dir).collect():
        history = returns.pop((row.symbol, row.exchange))
        loss, variance = garch(history, row.alpha, row.beta)
        assert (row.return_count, row.loss, row.next_volatility**2) == pytest.approx(
            (len(history), loss, variance)
        )
        assert row.loss <= garch(history, *param_grid)[0].min() + 1e-9
    assert not returns


def test_regimes_label_every_market_minute(spark, sample_dir):
    result = to_pandas(learning.volatility_regimes(spark, sample_dir))
    assert sorted(result["window_start"]) == sorted(
        set(values(load(spark, sample_dir, "minute_bars"), "window_start"))
    )
    by_regime = result.groupby("regime")[
        ["typical_move_pct", "threshold_factor"]
    ].mean()
    assert (by_regime.loc["turbulent"] > by_regime.loc["calm"]).all()


def test_regimes_recover_synthetic_turbulent_periods(spark):
    rng = np.random.default_rng(3)
    is_turbulent = np.arange(240) // 40 % 3 == 1
    bars = [
        bar(at("10:00", day) + timedelta(minutes=minute), opened=price, symbol=symbol)
        for symbol in "ABCD"
        for day in (2, 3)
        for minute, price in enumerate(
            100 * np.exp(rng.normal(0, np.where(is_turbulent, 3e-3, 1e-3)).cumsum())
        )
    ]
    result = to_pandas(
        label_regimes(make_dataframe(spark, bars, BAR_SCHEMA))
    ).sort_values("window_start")
    assert (
        (result["regime"] == "turbulent") == np.tile(is_turbulent, 2)
    ).mean() >= 0.95
    assert (
        (result["live_probability"] > 0.5) == np.tile(is_turbulent, 2)
    ).mean() >= 0.9


def test_adaptive_model_refits_only_after_drift(spark, tmp_path):
    rng = np.random.default_rng(4)
    harness = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)

    def make_session_bars(day: int, symbol: str, base_volume: float) -> list[dict]:
        return [
            bar(
                at("10:00", day) + timedelta(minutes=minute),
                volume=int(base_volume * rng.lognormal(0, 0.3)),
                closed=100 + rng.normal(0, 0.2),
                symbol=symbol,
                ticks=int(rng.integers(2, 9)),
            )
            for minute in range(120)
        ]

    for day, volume in zip((2, 3, 4, 5), (1e3, 1e3, 1e5, 1e5)):
        scorer = AdaptiveScorer(spark, str(tmp_path / "out"))
        harness.deliver(
            scorer.start,
            make_session_bars(day, "STEADY", 1e3)
            + make_session_bars(day, "SHIFTS", volume),
        )
    harness.forget_commits(3)
    harness.run(scorer.start)

    scores = to_pandas(scorer.read())
    assert len(scores) == scores["score"].count() == 4 * 240
    by_symbol_day = scores.groupby(["symbol", scores["window_start"].dt.day])
    versions = by_symbol_day["model_version"].max().fillna(0)
    outlier_rates = by_symbol_day["is_outlier"].mean()
    assert (
        list(versions["STEADY"]) == [1, 1, 1, 1]
        and outlier_rates["STEADY"].max() < 0.05
    )
    assert list(versions["SHIFTS"]) == [1, 1, 1, 2]
    assert outlier_rates["SHIFTS", 4] > 0.95 and outlier_rates["SHIFTS", 5] < 0.05


def test_adaptive_model_scores_backlog_and_buffers_bars_until_fitted(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)
    scorer = AdaptiveScorer(spark, str(tmp_path / "out"), review_bars=5)
    harness.deliver(
        scorer.start,
        [bar(f"10:0{n}", 100 + n) for n in range(6)] + [bar("10:00", symbol="NEW")],
    )
    assert values(scorer.read().distinct(), "symbol", "is_outlier") == [
        ("AAA", False)
    ] * 6 + [("NEW", None)]
    harness.deliver(
        scorer.start, [bar(f"10:0{n}", 100 + n, symbol="NEW") for n in range(1, 5)]
    )
    assert (
        values(scorer.read().where("symbol = 'NEW'"), "model_version", "is_outlier")
        == [(1, False)] * 5
    )


def test_volume_forecast_fits_small_training_set(spark):
    alternating_bars = [
        bar(at(f"10:{n:02}", day), 1000 if n % 2 else 10)
        for day in (2, 3)
        for n in range(20)
    ]
    result = to_pandas(
        forecast_volumes(make_dataframe(spark, alternating_bars, BAR_SCHEMA))
    )
    assert (
        (result["predicted_volume"] > 100) == (result["total_volume"] > 100)
    ).mean() > 0.9
