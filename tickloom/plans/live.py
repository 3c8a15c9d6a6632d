"""Live views and alerts on the tick and bar streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import shared_sql as sql
from tickloom.plans.runs import process_backlog, replay_by_date
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load, load_stream
from tickloom.streaming.monitors import AnomalyNotifier, LateTickRouter, SilenceMonitor
from tickloom.streaming.upserts import LiveBars, PriceBoard
from tickloom.streaming.windows import QuoteCheck, SlidingActivity, TradingBursts

_MAX_EVENT_TIME_SQL = "(SELECT max(event_time) FROM silver_ticks)"


def stream_late_tick_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze ticks by ingestion date and return the side table of late-arriving ticks."""
    scratch_dir = new_scratch_path(spark, "late-ticks")
    router = LateTickRouter(spark, scratch_dir)
    replay_by_date(
        router.start, load(spark, data_dir, "bronze_ticks"), "ingested_at", scratch_dir
    )
    return router.read().drop("ingested_at")


STREAM_LATE_TICK_CAPTURE_SQL = f"""
SELECT arrival_no, {sql.TICK_COLUMNS},
       date_trunc('millisecond', max(event_time) OVER earlier) - INTERVAL 10 MINUTE AS cutoff
FROM bronze_ticks WHERE {sql.IS_VALID}
WINDOW earlier AS (ORDER BY ingested_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY event_time <= cutoff
"""


def stream_latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listing's latest price and most recent daily statistics from the tick stream."""
    scratch_dir = new_scratch_path(spark, "price-board")
    board = PriceBoard(spark, f"{scratch_dir}/board")
    process_backlog(
        board.start, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return board.read()


STREAM_LATEST_PRICE_BOARD_SQL = """
SELECT symbol, exchange, max(event_time) AS last_time, arg_max(price, event_time) AS last_price,
       arg_min(price, event_time) AS day_open, max(price) AS day_high, min(price) AS day_low,
       sum(volume)::BIGINT AS day_volume, count(*) AS day_ticks
FROM silver_ticks GROUP BY symbol, exchange, event_time::DATE
QUALIFY last_time = max(last_time) OVER (PARTITION BY symbol, exchange)
"""


def stream_live_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial bars as ticks arrive, so consumers need not wait ten minutes for final bars."""
    scratch_dir = new_scratch_path(spark, "live-bars")
    bars = LiveBars(spark, f"{scratch_dir}/bars")
    process_backlog(
        bars.start, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return bars.read()


STREAM_LIVE_BARS_UPSERT_SQL = f"""
SELECT symbol, exchange, window_start, open_price, high_price, low_price, close_price, total_volume,
       tick_count, window_end <= {_MAX_EVENT_TIME_SQL} - INTERVAL 10 MINUTE AS is_final
FROM {sql.minute_bars_sql("silver_ticks")}
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count, volume and prices per symbol for closed five-minute windows sliding every minute."""
    scratch_dir = new_scratch_path(spark, "activity")
    activity = SlidingActivity(spark, f"{scratch_dir}/windows")
    process_backlog(
        activity.start, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return activity.read()


STREAM_SLIDING_ACTIVITY_SQL = f"""
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS tick_count,
       sum(volume)::BIGINT AS total_volume, max(price) AS high_price, min(price) AS low_price,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
      FROM silver_ticks)
WHERE window_end <= {_MAX_EVENT_TIME_SQL} - INTERVAL 10 MINUTE GROUP BY symbol, window_start
"""


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks per symbol with a ten-second gap and return closed sessions of at least five ticks."""
    scratch_dir = new_scratch_path(spark, "bursts")
    bursts = TradingBursts(spark, f"{scratch_dir}/bursts")
    process_backlog(
        bursts.start, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return bursts.read()


STREAM_TRADING_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time)
              > INTERVAL 10 SECOND AS is_new
    FROM silver_ticks),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY event_time) AS burst FROM marked)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time,
       arg_min(price, event_time) AS first_price, arg_max(price, event_time) AS last_price,
       count(*) AS tick_count, sum(volume)::BIGINT AS total_volume
FROM numbered GROUP BY symbol, burst
HAVING tick_count >= 5 AND last_time <= date_trunc('millisecond', {_MAX_EVENT_TIME_SQL}) - INTERVAL 610 SECOND
"""


def stream_feed_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol has no ticks for over five minutes while the market is active."""
    scratch_dir = new_scratch_path(spark, "silences")
    monitor = SilenceMonitor(spark, scratch_dir)
    process_backlog(
        monitor.start, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return monitor.read()


STREAM_FEED_SILENCE_ALERTS_SQL = f"""
SELECT symbol, event_time AS last_time, price AS last_price, event_time + INTERVAL 5 MINUTE AS alert_time
FROM silver_ticks
QUALIFY coalesce(lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) > alert_time, true)
    AND max(event_time) OVER (PARTITION BY event_time::DATE) > alert_time
    AND event_time < {_MAX_EVENT_TIME_SQL} - INTERVAL 15 MINUTE
"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit anomaly notifications from the bar stream with a fifteen-minute cooldown per symbol."""
    scratch_dir = new_scratch_path(spark, "notifications")
    notifier = AnomalyNotifier(spark, scratch_dir)
    process_backlog(
        notifier.start, load_stream(spark, data_dir, "minute_bars"), scratch_dir
    )
    return notifier.read()


STREAM_ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE flags AS MATERIALIZED (
    SELECT symbol, window_start, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n,
           CASE WHEN NOT bool_or(is_volume) THEN 'PRICE' WHEN NOT bool_or(is_price) THEN 'VOLUME'
                ELSE 'PRICE_AND_VOLUME' END AS anomaly_type
    FROM {sql.SCORED_BARS} WHERE is_price OR is_volume GROUP BY symbol, window_start),
sent AS (
    SELECT symbol, window_start, n, anomaly_type, 0::BIGINT AS suppressed_before FROM flags WHERE n = 1
    UNION ALL
    SELECT sent.symbol, min(flags.window_start), min(flags.n), arg_min(flags.anomaly_type, flags.n),
           min(flags.n - sent.n - 1)
    FROM sent JOIN flags
      ON flags.symbol = sent.symbol AND flags.window_start >= sent.window_start + INTERVAL 15 MINUTE
    GROUP BY sent.symbol)
SELECT * EXCLUDE (n) FROM sent
"""


def stream_tick_quote_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tick and quote streams and flag ticks that deviate from the vendor price for the same minute."""
    scratch_dir = new_scratch_path(spark, "quote-check")
    quote_check = QuoteCheck(spark, f"{scratch_dir}/contradictions")
    start_query = partial(
        quote_check.start, quotes=load_stream(spark, data_dir, "vendor_quotes")
    )
    process_backlog(
        start_query, load_stream(spark, data_dir, "silver_ticks"), scratch_dir
    )
    return quote_check.read()


STREAM_TICK_QUOTE_CHECK_SQL = f"""
SELECT symbol, event_time, fetched_at, price, close AS vendor_close,
       (price - close) / close * 100 AS difference_pct
FROM silver_ticks JOIN (SELECT DISTINCT * FROM vendor_quotes WHERE isfinite(close) AND close > 0)
  ON ticker = symbol || '.NS' AND bar_time = date_trunc('minute', event_time)
 AND fetched_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
WHERE exchange = 'NSE' AND abs({sql.round_sql("difference_pct", 4)}) >= 1
"""
