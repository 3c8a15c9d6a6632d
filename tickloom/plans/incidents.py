"""Anomaly investigation queries: episodes, forward returns, tick context, digests and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.reporting import write_digests
from tickloom.operators import incidents
from tickloom.operators.anomalies import detect_anomalies, score_history
from tickloom.plans import shared_sql as sql
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's anomalies into episodes, with one row per incident."""
    return incidents.sessionize_anomalies(
        detect_anomalies(load(spark, data_dir, "minute_bars"))
    )


ANOMALY_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start)
              > INTERVAL 5 MINUTE AS is_new
    FROM {sql.SCORED_BARS} WHERE anomaly_type IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY window_start) AS episode FROM marked)
SELECT symbol, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS anomaly_count,
       count(*) FILTER (is_price) AS price_anomalies, count(*) FILTER (is_volume) AS volume_anomalies,
       sum(total_volume)::BIGINT AS total_volume, max(abs(price_change_pct)) AS peak_move_pct
FROM numbered GROUP BY symbol, episode
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 16 pairs of price and volume thresholds, counting the anomalies each would have flagged."""
    return incidents.sweep_thresholds(
        score_history(load(spark, data_dir, "minute_bars"))
    )


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH grid AS (
    SELECT price_threshold, unnest([2, 3, 5, 10])::DOUBLE AS volume_threshold
    FROM (SELECT unnest([0.5, 1, 2, 3])::DOUBLE AS price_threshold)),
flags AS (
    SELECT grid.*, symbol, abs(price_change_pct) >= price_threshold AS price,
           volume_ratio >= volume_threshold AS volume
    FROM grid LEFT JOIN {sql.SCORED_BARS}
      ON abs(price_change_pct) >= price_threshold OR volume_ratio >= volume_threshold)
SELECT price_threshold, volume_threshold, count(*) FILTER (price AND NOT volume) AS price_only,
       count(*) FILTER (volume AND NOT price) AS volume_only,
       count(*) FILTER (price AND volume) AS price_and_volume, count(DISTINCT symbol) AS flagged_symbols,
       count(symbol) / (SELECT greatest(count(*), 1) FROM minute_bars) AS flagged_share
FROM flags GROUP BY price_threshold, volume_threshold
"""


def anomaly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-, 5- and 15-minute forward returns after each anomaly to show which alerts matter."""
    return incidents.compute_forward_returns(
        score_history(load(spark, data_dir, "minute_bars"))
    )


ANOMALY_FORWARD_RETURNS_SQL = f"""
WITH aftermath AS (
    SELECT anomaly.*, date_diff('minute', anomaly.window_start, later.window_start) AS minutes,
           (later.close_price - anomaly.close_price) / anomaly.close_price * 100 AS change
    FROM {sql.ANOMALIES} anomaly LEFT JOIN minute_bars later
      ON later.symbol = anomaly.symbol AND later.exchange IS NOT DISTINCT FROM anomaly.exchange
     AND later.window_start > anomaly.window_start
     AND later.window_start <= anomaly.window_start + INTERVAL 15 MINUTE)
SELECT symbol, exchange, window_start, anomaly_type, price_change_pct,
       arg_max(change, minutes) FILTER (minutes <= 1) AS return_1_pct,
       arg_max(change, minutes) FILTER (minutes <= 5) AS return_5_pct, arg_max(change, minutes) AS return_15_pct
FROM aftermath GROUP BY ALL
"""


def anomaly_tick_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks from all exchanges around each price anomaly to support investigation."""
    return incidents.get_ticks_around_price_moves(load(spark, data_dir, "silver_ticks"))


ANOMALY_TICK_CONTEXT_SQL = f"""
SELECT bar.symbol, bar.exchange, window_start, event_time,
       CASE WHEN event_time < window_start THEN 'before' WHEN event_time < window_end THEN 'during'
            ELSE 'after' END AS phase,
       tick.exchange AS tick_exchange, price, volume
FROM {sql.minute_bars_sql("silver_ticks")} bar JOIN silver_ticks tick
  ON tick.symbol = bar.symbol AND event_time >= window_start - INTERVAL 2 MINUTE
 AND event_time < window_start + INTERVAL 3 MINUTE
WHERE abs(price_change_pct) >= 1
"""


def watchlist_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily anomaly digest for each watchlist to an outbox and return the outbox contents."""
    anomalies = detect_anomalies(load(spark, data_dir, "minute_bars"))
    return write_digests(
        load(spark, data_dir, "watchlists"),
        anomalies,
        new_scratch_path(spark, "digests"),
    )


WATCHLIST_ALERT_DIGEST_SQL = f"""
SELECT list_id, trade_date, sum(anomalies)::BIGINT AS anomaly_count, count(*) AS symbols_flagged,
       first(symbol ORDER BY anomalies DESC, symbol) AS top_symbol, min(earliest) AS first_anomaly
FROM (SELECT symbol, window_start::DATE AS trade_date, count(*) AS anomalies, min(window_start) AS earliest
      FROM {sql.ANOMALIES} GROUP BY ALL)
JOIN {sql.WATCHED_SYMBOLS} USING (symbol) GROUP BY list_id, trade_date
"""
