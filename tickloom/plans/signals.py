"""Anomaly signals that complement the fixed price and volume thresholds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import signals
from tickloom.operators.baselines import compute_spike_free_baselines
from tickloom.plans import shared_sql as sql
from tickloom.sources.tables import load


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bars whose price change or volume has |z-score| >= 3 against the listing's previous 30 bars."""
    return signals.detect_zscore_outliers(load(spark, data_dir, "minute_bars"))


ZSCORE_ANOMALIES_SQL = """
SELECT *, (observed - avg(observed) OVER history) / stddev_samp(observed) OVER history AS z_score,
       (count(*) OVER history)::INT AS history_bars
FROM (SELECT symbol, exchange, window_start, unnest(['price', 'volume']) AS measure,
             unnest([price_change_pct, total_volume::DOUBLE]) AS observed
      FROM minute_bars)
WINDOW history AS (PARTITION BY symbol, exchange, measure ORDER BY window_start
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY history_bars >= 10 AND max(observed) OVER history > min(observed) OVER history AND abs(z_score) >= 3
"""


def moving_average_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bars whose close deviates at least 2% from the mean close of the listing's previous 20 bars."""
    return signals.moving_average_outliers(load(spark, data_dir, "minute_bars"))


MOVING_AVERAGE_DEVIATION_SQL = f"""
SELECT symbol, exchange, window_start, close_price, avg(close_price) OVER history AS moving_average,
       (close_price - moving_average) / moving_average * 100 AS deviation_pct
FROM minute_bars WINDOW history AS ({sql.BY_LISTING} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 20 AND abs({sql.round_sql("deviation_pct", 4)}) >= 2
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's 30-minute rolling volatility and flag bursts of at least twice its baseline."""
    return signals.volatility_bursts(load(spark, data_dir, "minute_bars"))


ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, exchange, window_start, (count(*) OVER recent)::INT AS return_count,
       stddev_samp(r) OVER recent AS volatility,
       CASE WHEN count(*) OVER earlier >= 30 THEN stddev_samp(r) OVER earlier END AS usual_volatility,
       coalesce(usual_volatility > 0 AND volatility >= 2 * usual_volatility, false) AS is_burst
FROM {sql.RETURNS}
WINDOW recent AS ({sql.BY_LISTING} RANGE BETWEEN INTERVAL 29 MINUTE PRECEDING AND CURRENT ROW),
       earlier AS ({sql.BY_LISTING} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 MINUTE PRECEDING)
QUALIFY return_count >= 10
"""


def sudden_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps between consecutive bars, which the intrabar rule misses when a minute has one tick."""
    return signals.detect_price_jumps(load(spark, data_dir, "minute_bars"))


SUDDEN_PRICE_MOVES_SQL = f"""
SELECT symbol, exchange, window_start, lag(close_price) OVER same_day AS previous_close, close_price,
       (close_price - previous_close) / previous_close * 100 AS move_pct,
       date_diff('minute', lag(window_start) OVER same_day, window_start)::INT AS minutes_apart,
       abs(price_change_pct) < 1 AS missed_in_bar
FROM minute_bars WINDOW same_day AS (PARTITION BY symbol, exchange, window_start::DATE ORDER BY window_start)
QUALIFY abs({sql.round_sql("move_pct", 4)}) >= 1
"""


def time_of_day_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes against the same time of day on earlier dates, so normal opening volume is not flagged."""
    return signals.detect_seasonal_volume_spikes(load(spark, data_dir, "minute_bars"))


TIME_OF_DAY_VOLUME_SPIKES_SQL = """
SELECT symbol, exchange, window_start, total_volume,
       sum(total_volume) OVER history / count(*) OVER history AS slot_avg_volume,
       count(*) OVER history AS history_bars, total_volume / slot_avg_volume AS volume_ratio
FROM minute_bars
WINDOW history AS (PARTITION BY symbol, exchange, hour(window_start), minute(window_start) // 15
                   ORDER BY window_start::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_bars >= 10 AND slot_avg_volume > 0 AND volume_ratio >= 3
"""


def spike_free_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline volume, iteratively removing spikes so they do not inflate it."""
    return compute_spike_free_baselines(load(spark, data_dir, "minute_bars"))


SPIKE_FREE_VOLUME_BASELINE_SQL = """
WITH RECURSIVE steps AS (
    SELECT symbol, 0 AS step, count(*) AS bars, sum(total_volume) / count(*) AS mean, max(total_volume) AS top
    FROM minute_bars GROUP BY symbol
    UNION ALL
    SELECT symbol, step + 1, count(*), sum(total_volume) / count(*), max(total_volume)
    FROM steps JOIN minute_bars USING (symbol)
    WHERE mean > 0 AND top >= 3 * mean AND total_volume < 3 * mean GROUP BY symbol, step)
SELECT symbol, arg_min(mean, step) AS raw_avg_volume, arg_max(mean, step) AS clean_avg_volume,
       min(bars) AS kept_bars, max(bars) - min(bars) AS removed_bars, max(step) AS rounds
FROM steps GROUP BY symbol
"""


def realized_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's daily realized volatility and jump share, to separate shocks from sustained volatility."""
    return signals.compute_realized_volatility(load(spark, data_dir, "minute_bars"))


REALIZED_VOLATILITY_DAILY_SQL = f"""
WITH days AS (
    SELECT now.symbol, now.exchange, now.window_start::DATE AS trade_date, count(*) AS return_count,
           sum(now.r * now.r) AS variance, pi() / 2 * count(*) * avg(abs(now.r * prior.r)) AS bipower
    FROM {sql.RETURNS} now LEFT JOIN {sql.RETURNS} prior
      ON now.symbol = prior.symbol AND now.exchange IS NOT DISTINCT FROM prior.exchange
     AND now.window_start = prior.window_start + INTERVAL 1 MINUTE
     AND now.window_start::DATE = prior.window_start::DATE
    GROUP BY ALL)
SELECT symbol, exchange, trade_date, return_count, sqrt(variance) AS volatility,
       CASE WHEN variance > 0 AND bipower IS NOT NULL THEN greatest(1 - bipower / variance, 0) END AS jump_share
FROM days
"""
