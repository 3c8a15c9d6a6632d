"""Medallion pipeline from topic messages to anomalies: individual stages, end-to-end runs and batch backfills."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.backfill import rebuild, rescore
from tickloom.operators.bars import build_gold_bars
from tickloom.plans import shared_sql as sql
from tickloom.plans.runs import process_backlog, run_replay
from tickloom.schemas import ANOMALY_SCHEMA, BAR_SCHEMA, BAR_KEY, TICK_SCHEMA
from tickloom.sources.replay import DailyReplay
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load, load_stream, read_table_or_empty, table_path
from tickloom.streaming.history import TRADE_DATE
from tickloom.streaming.medallion import MedallionPipeline
from tickloom.streaming.stages import (
    start_anomalies,
    start_bars,
    start_bronze,
    start_silver,
)


def ingest_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic messages into a bronze table of parsed, unvalidated ticks."""
    scratch_dir = new_scratch_path(spark, "bronze")
    process_backlog(
        partial(start_bronze, path=f"{scratch_dir}/bronze"),
        load_stream(spark, data_dir, "tick_messages"),
        scratch_dir,
    )
    return read_table_or_empty(spark, f"{scratch_dir}/bronze", TICK_SCHEMA)


INGEST_BRONZE_STREAM_SQL = f"SELECT {sql.TICK_COLUMNS} FROM {sql.DECODED_MESSAGES}"


def clean_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream into silver, keeping the first valid tick per symbol and event time."""
    scratch_dir = new_scratch_path(spark, "silver")
    process_backlog(
        partial(start_silver, path=f"{scratch_dir}/silver"),
        load_stream(spark, data_dir, "bronze_ticks"),
        scratch_dir,
    )
    return read_table_or_empty(spark, f"{scratch_dir}/silver", TICK_SCHEMA)


CLEAN_SILVER_STREAM_SQL = (
    f"SELECT {sql.TICK_COLUMNS} FROM {sql.deduplicated_ticks_sql('bronze_ticks')}"
)


def gold_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver stream into closed one-minute bars. Windows in the last ten minutes remain open."""
    scratch_dir = new_scratch_path(spark, "bars")
    process_backlog(
        partial(start_bars, path=f"{scratch_dir}/bars"),
        load_stream(spark, data_dir, "silver_ticks"),
        scratch_dir,
    )
    return read_table_or_empty(spark, f"{scratch_dir}/bars", BAR_SCHEMA)


GOLD_BARS_STREAM_SQL = f"SELECT * FROM {sql.closed_bars_sql('silver_ticks')}"


def gold_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bars into a table one date at a time and detect anomalies against baselines from earlier dates."""
    scratch_dir = new_scratch_path(spark, "anomalies")
    replay = DailyReplay(
        load(spark, data_dir, "minute_bars"),
        "window_start",
        f"{scratch_dir}/bars",
        TRADE_DATE,
    )
    run_replay(
        partial(
            start_anomalies,
            path=f"{scratch_dir}/anomalies",
            history_paths=[replay.inbox.path],
        ),
        replay,
        scratch_dir,
    )
    return read_table_or_empty(spark, f"{scratch_dir}/anomalies", ANOMALY_SCHEMA)


GOLD_ANOMALIES_STREAM_SQL = f"""
WITH marked AS (
    SELECT *, (SELECT sum(total_volume) / count(*) FROM minute_bars history
               WHERE history.symbol = bar.symbol AND history.window_start::DATE < bar.day) AS avg_volume
    FROM (SELECT *, window_start::DATE AS day FROM minute_bars) bar)
SELECT * FROM {sql.anomaly_rows_sql(sql.classified_bars_sql("marked"))}
"""


def medallion_stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages over the topic backlog, using stored bars as history, and return the anomalies."""
    history_paths = [table_path(data_dir, "minute_bars")]
    pipeline = MedallionPipeline(
        spark,
        new_scratch_path(spark, "medallion"),
        every=None,
        stored_history=history_paths,
    )
    pipeline.start(load_stream(spark, data_dir, "tick_messages"))
    return pipeline.read("anomalies")


MEDALLION_STREAM_END_TO_END_SQL = f"""
WITH silver AS {sql.deduplicated_ticks_sql(sql.DECODED_MESSAGES, "received_at, partition_no, offset_no")},
bars AS {sql.closed_bars_sql("silver")},
baselines AS (
    SELECT symbol, sum(total_volume) / count(*) AS avg_volume FROM minute_bars
    WHERE window_start < (SELECT min(window_start) FROM bars) GROUP BY symbol),
marked AS (SELECT * FROM bars LEFT JOIN baselines USING (symbol))
SELECT * FROM {sql.anomaly_rows_sql(sql.classified_bars_sql("marked"))}
"""


def medallion_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart all four stages for each day of messages and return per-symbol row counts for every layer."""
    scratch_dir = new_scratch_path(spark, "recovery")
    pipeline = MedallionPipeline(spark, scratch_dir, every=None)
    replay = DailyReplay(
        load(spark, data_dir, "tick_messages"),
        "received_at",
        f"{scratch_dir}/deliveries",
    )
    for _ in replay.land():
        pipeline.start(replay.stream())
    # Restarts must be idempotent: another run with no new input must not change any counts.
    pipeline.start(replay.stream())
    return pipeline.row_counts()


MEDALLION_RESTART_RECOVERY_SQL = f"""
WITH bronze AS (SELECT *, received_at::DATE AS day FROM {sql.DECODED_MESSAGES}),
days AS (SELECT day, max(event_time) FILTER ({sql.IS_VALID}) AS newest FROM bronze GROUP BY day),
cutoffs AS (
    SELECT day, date_trunc('millisecond', max(newest) OVER earlier) - INTERVAL 10 MINUTE AS cutoff FROM days
    WINDOW earlier AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
timely AS (SELECT * FROM bronze JOIN cutoffs USING (day) WHERE cutoff IS NULL OR event_time > cutoff),
silver AS {sql.deduplicated_ticks_sql("timely", "received_at, partition_no, offset_no")},
gold AS (
    SELECT symbol, count(*) AS bars, sum(tick_count) AS ticks, sum(total_volume) AS volume,
           count(*) FILTER (abs(price_change_pct) >= 1) AS moves
    FROM {sql.closed_bars_sql("silver")} GROUP BY symbol)
SELECT symbol, bronze_rows, coalesce(kept, 0) AS silver_rows, coalesce(bars, 0) AS bar_rows,
       coalesce(ticks, 0)::BIGINT AS bar_ticks, coalesce(volume, 0)::BIGINT AS bar_volume,
       coalesce(moves, 0) AS price_anomalies
FROM (SELECT symbol, count(*) AS bronze_rows FROM bronze GROUP BY symbol)
LEFT JOIN (SELECT symbol, count(*) AS kept FROM silver GROUP BY symbol) USING (symbol)
LEFT JOIN gold USING (symbol)
"""


def medallion_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, bars and anomalies from all of bronze, and return each bar with its anomaly type."""
    tables = rebuild(
        load(spark, data_dir, "bronze_ticks"), new_scratch_path(spark, "rebuild")
    )
    join_key = F.struct(*BAR_KEY).alias("key")
    anomaly_labels = tables.anomalies.select(join_key, "anomaly_type")
    return (
        tables.bars.select(join_key, "*")
        .join(anomaly_labels, "key", "left")
        .drop("key")
    )


MEDALLION_BATCH_BACKFILL_SQL = f"""
SELECT * EXCLUDE (avg_volume, volume_ratio, is_price, is_volume)
FROM {sql.scored_history_sql(sql.minute_bars_sql(sql.deduplicated_ticks_sql("bronze_ticks")))}
"""


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV bars from all silver ticks, including windows that would still be open in a stream."""
    return build_gold_bars(load(spark, data_dir, "silver_ticks"))


OHLCV_BARS_SQL = f"SELECT * FROM {sql.minute_bars_sql('silver_ticks')}"


def anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill anomalies for the full bar history, scoring each bar against its symbol's earlier bars."""
    return rescore(
        load(spark, data_dir, "minute_bars"), new_scratch_path(spark, "rescore")
    )


ANOMALY_BACKFILL_SQL = f"SELECT * FROM {sql.ANOMALIES}"
