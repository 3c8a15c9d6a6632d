"""Rule-based anomaly detection for bars: price moves and volume spikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import REPORT_DECIMALS
from tickloom.operators.baselines import with_baseline, with_running_baseline
from tickloom.schemas import ANOMALY_SCHEMA
from tickloom.settings import DEFAULTS, Settings

PRICE = "PRICE"
VOLUME = "VOLUME"
PRICE_AND_VOLUME = "PRICE_AND_VOLUME"

# SQL predicates on ``anomaly_type``. A PRICE_AND_VOLUME bar matches all three.
IS_PRICE_ANOMALY = f"anomaly_type IN ('{PRICE}', '{PRICE_AND_VOLUME}')"
IS_VOLUME_ANOMALY = f"anomaly_type IN ('{VOLUME}', '{PRICE_AND_VOLUME}')"
IS_COMBINED_ANOMALY = f"anomaly_type = '{PRICE_AND_VOLUME}'"


def is_price_move(settings: Settings = DEFAULTS) -> Column:
    """Return whether the absolute value of a bar's stored percent change reaches the price threshold."""
    return F.abs("price_change_pct") >= settings.price_threshold


def anomaly_type(is_price_anomaly: Column, is_volume_anomaly: Column) -> Column:
    """Return the anomaly label for the price and volume flags, or null if neither is set."""
    return (
        F.when(is_price_anomaly & is_volume_anomaly, PRICE_AND_VOLUME)
        .when(is_price_anomaly, PRICE)
        .when(is_volume_anomaly, VOLUME)
    )


def classify_bars(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``volume_ratio`` and ``anomaly_type`` to bars that have an ``avg_volume`` column.

    The ratio is 0 without a positive baseline, so a new symbol can only trigger a price anomaly.
    """
    bars_with_ratio = bars.selectExpr(
        "*", "IF(avg_volume > 0, total_volume / avg_volume, 0D) AS volume_ratio"
    )
    is_volume_spike = F.col("volume_ratio") >= settings.volume_threshold
    return bars_with_ratio.withColumn(
        "anomaly_type", anomaly_type(is_price_move(settings), is_volume_spike)
    )


def score_history(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each bar against all earlier bars, so the result does not depend on how they were batched."""
    return classify_bars(with_running_baseline(bars), settings)


def score_batch(
    bars: DataFrame, volume_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify a batch of bars against the volume totals accumulated before it."""
    return classify_bars(with_baseline(bars, volume_totals), settings)


def flagged(scored: DataFrame) -> DataFrame:
    """Filter classified bars to anomalies and select the anomaly table's columns. Baseline and ratio are rounded only here."""
    rounded_cols = ("avg_volume", "volume_ratio")
    return scored.filter("anomaly_type IS NOT NULL").selectExpr(
        *(
            f"round({name}, {REPORT_DECIMALS}) {name}" if name in rounded_cols else name
            for name in ANOMALY_SCHEMA.names
        )
    )


def detect_anomalies(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the anomaly table from the full bar history."""
    return flagged(score_history(bars, settings))
