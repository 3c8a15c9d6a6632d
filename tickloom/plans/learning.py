"""Models trained on historical bars. Supervised models use the last date as the test set."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.clusters import cluster_profiles
from tickloom.models.factors import compute_factor_loadings
from tickloom.models.forecast import forecast_volumes, warn_of_anomalies
from tickloom.models.garch import fit_volatility
from tickloom.models.gaussian import score_last_date_outliers
from tickloom.models.regimes import label_regimes
from tickloom.operators.returns import stock_returns
from tickloom.plans.runs import replay_by_date
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.sinks import replace_table
from tickloom.sources.tables import load
from tickloom.streaming.monitors import AdaptiveScorer


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bar volumes on the last date from earlier bars, as a more accurate baseline than the all-time mean."""
    return forecast_volumes(load(spark, data_dir, "minute_bars"))


def anomaly_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bar on the last date, return the probability of an anomaly in the next five minutes and the outcome."""
    return warn_of_anomalies(load(spark, data_dir, "minute_bars"))


def symbol_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stocks to four clusters by intraday trading profile and store the cluster centroids."""
    clustering = cluster_profiles(load(spark, data_dir, "minute_bars"))
    replace_table(clustering.centres, new_scratch_path(spark, "cluster-profiles"))
    return clustering.members


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last date's bars by distance from their symbol's typical price change, range, volume and tick count."""
    return score_last_date_outliers(load(spark, data_dir, "minute_bars"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the dominant common factor in the market's one-minute returns."""
    return compute_factor_loadings(stock_returns(load(spark, data_dir, "minute_bars")))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each listing's returns and forecast the next minute's volatility."""
    return fit_volatility(load(spark, data_dir, "minute_bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market minute as calm or turbulent so that anomaly thresholds can adapt to the regime."""
    return label_regimes(load(spark, data_dir, "minute_bars"))


def stream_adaptive_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars one date at a time through models that refit when drift is detected, and return all scores."""
    scratch_dir = new_scratch_path(spark, "adaptive-scores")
    scorer = AdaptiveScorer(spark, scratch_dir)
    replay_by_date(
        scorer.start, load(spark, data_dir, "minute_bars"), "window_start", scratch_dir
    )
    return scorer.read()
