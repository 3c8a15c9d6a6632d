"""Price series derived from ticks and minute bars. A listing is one symbol on one exchange."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, order_flow
from tickloom.operators.drawdown import compute_max_drawdowns
from tickloom.operators.trend import label_trends
from tickloom.plans import shared_sql as sql
from tickloom.sources.tables import load


def wider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5, 15 and 60 minutes for longer chart ranges."""
    return bars.resample_bars(load(spark, data_dir, "minute_bars"))


WIDER_BARS_SQL = """
SELECT width_minutes, symbol, exchange, bucket AS window_start,
       bucket + to_minutes(width_minutes) AS window_end,
       arg_min(open_price, minute) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, minute) AS close_price, sum(avg_price * tick_count) / sum(tick_count) AS avg_price,
       (arg_max(close_price, minute) / arg_min(open_price, minute) - 1) * 100 AS price_change_pct,
       sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count
FROM (SELECT *, window_start AS minute, time_bucket(to_minutes(width_minutes), window_start) AS bucket
      FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM minute_bars))
GROUP BY width_minutes, symbol, exchange, bucket
"""


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars, with the overnight gap and the close-to-close return."""
    return bars.with_overnight_change(
        bars.aggregate_daily_bars(load(spark, data_dir, "minute_bars"))
    ).drop("tick_count")


DAILY_BARS_SQL = """
SELECT *, lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY trade_date) AS previous_close,
       (open_price - previous_close) / previous_close * 100 AS gap_pct,
       (close_price - previous_close) / previous_close * 100 AS return_pct
FROM (SELECT symbol, exchange, window_start::DATE AS trade_date,
             arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price,
             min(low_price) AS low_price, arg_max(close_price, window_start) AS close_price,
             sum(total_volume)::BIGINT AS total_volume
      FROM minute_bars GROUP BY ALL)
"""


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous minute series per listing and date, forward-filling the close for minutes without ticks."""
    return bars.forward_fill_gaps(load(spark, data_dir, "minute_bars"))


GAP_FILLED_BARS_SQL = """
WITH grid AS (
    SELECT symbol, exchange,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
    FROM minute_bars GROUP BY symbol, exchange, window_start::DATE),
matched AS (
    SELECT bar.*, minute, minute = window_start AS is_real
    FROM grid ASOF JOIN minute_bars bar
      ON grid.symbol = bar.symbol AND grid.exchange IS NOT DISTINCT FROM bar.exchange AND minute >= window_start)
SELECT symbol, exchange, minute AS window_start, if(is_real, open_price, close_price) AS open_price,
       if(is_real, high_price, close_price) AS high_price, if(is_real, low_price, close_price) AS low_price,
       close_price, if(is_real, total_volume, 0) AS total_volume, if(is_real, tick_count, 0) AS tick_count,
       date_diff('minute', matched.window_start, minute)::INT AS minutes_stale
FROM matched
"""


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's volume-weighted average price (VWAP), per minute and cumulatively within each day."""
    return bars.compute_running_vwap(load(spark, data_dir, "silver_ticks"))


SESSION_VWAP_SQL = """
SELECT symbol, exchange, window_start, turnover / nullif(volume, 0) AS minute_vwap,
       sum(turnover) OVER so_far / nullif(sum(volume) OVER so_far, 0) AS session_vwap,
       (sum(volume) OVER so_far)::BIGINT AS session_volume
FROM (SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start,
             sum(price * volume) AS turnover, sum(volume) AS volume
      FROM silver_ticks GROUP BY ALL)
WINDOW so_far AS (PARTITION BY symbol, exchange, window_start::DATE ORDER BY window_start)
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's maximum drawdown, with its peak, trough and recovery timestamps."""
    return compute_max_drawdowns(load(spark, data_dir, "minute_bars"))


MAX_DRAWDOWN_SQL = f"""
WITH falls AS (
    SELECT *, max(close_price) OVER ({sql.BY_LISTING}) AS peak, (peak - close_price) / peak * 100 AS fall
    FROM minute_bars),
worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY fall DESC, window_start) = 1)
SELECT worst.symbol, worst.exchange, fall AS drawdown_pct,
       min(bar.window_start) FILTER (fall > 0 AND bar.close_price = peak) AS peak_at,
       min(worst.window_start) FILTER (fall > 0) AS trough_at,
       min(bar.window_start)
           FILTER (fall > 0 AND bar.close_price >= peak AND bar.window_start > worst.window_start) AS recovered_at
FROM worst JOIN minute_bars bar ON bar.symbol = worst.symbol AND bar.exchange IS NOT DISTINCT FROM worst.exchange
GROUP BY worst.symbol, worst.exchange, fall
"""


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each listing's full history and label the trend."""
    return label_trends(load(spark, data_dir, "minute_bars"))


EXPONENTIAL_TREND_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, exchange, window_start, close_price, row_number() OVER ({sql.BY_LISTING}) AS n
    FROM minute_bars),
averages AS (
    SELECT symbol, exchange, window_start, n, close_price AS ema_fast, close_price AS ema_slow
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.exchange, bar.window_start, bar.n,
           ema_fast + (close_price - ema_fast) * 2 / 13, ema_slow + (close_price - ema_slow) * 2 / 27
    FROM averages prior JOIN numbered bar
      ON bar.symbol = prior.symbol AND bar.exchange IS NOT DISTINCT FROM prior.exchange AND bar.n = prior.n + 1)
SELECT * EXCLUDE (n), CASE WHEN ema_fast > 1.001 * ema_slow THEN 'up'
                           WHEN ema_fast < 0.999 * ema_slow THEN 'down' ELSE 'flat' END AS trend
FROM averages
"""


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each minute's volume into buy and sell volume to show which side drove a spike."""
    return order_flow.compute_signed_volume(load(spark, data_dir, "silver_ticks"))


ORDER_FLOW_IMBALANCE_SQL = """
WITH moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY symbol, exchange, event_time::DATE ORDER BY event_time) AS move
    FROM silver_ticks),
sides AS (
    SELECT *, last_value(nullif(move, 0) IGNORE NULLS)
              OVER (PARTITION BY symbol, exchange, event_time::DATE ORDER BY event_time) AS side
    FROM moves)
SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start,
       sum(if(side > 0, volume, 0))::BIGINT AS buy_volume, sum(if(side < 0, volume, 0))::BIGINT AS sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sides GROUP BY symbol, exchange, window_start
"""


def volume_clock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50 equal-volume bars per listing and date, sampling active periods more finely than quiet ones."""
    return order_flow.build_volume_bars(load(spark, data_dir, "silver_ticks"))


VOLUME_CLOCK_BARS_SQL = """
WITH placed AS (
    SELECT *, (sum(volume) OVER (session ORDER BY event_time) - volume) * 50 // sum(volume) OVER session AS bar
    FROM silver_ticks WHERE volume > 0 WINDOW session AS (PARTITION BY symbol, exchange, event_time::DATE))
SELECT symbol, exchange, event_time::DATE AS trade_date, bar::INT + 1 AS bar_no, min(event_time) AS first_time,
       max(event_time) AS last_time, arg_min(price, event_time) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, event_time) AS close_price, sum(volume)::BIGINT AS total_volume,
       count(*) AS tick_count
FROM placed GROUP BY ALL
"""
