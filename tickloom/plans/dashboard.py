"""Dashboard queries. A selection is one symbol, or null for the whole market."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.dashboard import Dashboard
from tickloom.operators import views
from tickloom.operators.anomalies import detect_anomalies
from tickloom.plans import shared_sql as sql
from tickloom.plans.medallion import GOLD_ANOMALIES_STREAM_SQL
from tickloom.schemas import BAR_SCHEMA
from tickloom.sources.replay import DailyReplay
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.sinks import AppendTable, replace_table
from tickloom.sources.tables import load, read_stored_columns, table_path
from tickloom.streaming.history import TRADE_DATE
from tickloom.streaming.runner import Runner
from tickloom.streaming.stages import start_anomalies

_TILE_LABELS_SQL = """chr(8377) || format('{:,.2f}', close_price) AS price_label,
       chr(8377) || format('{:,.2f}', price_change) AS change_label,
       format('{:.2f}%', price_change_pct) AS change_pct_label,
       format('{:,}', total_volume) AS volume_label, tick_count::VARCHAR AS ticks_label"""


def _rank_per_selection_sql(relation: str) -> str:
    return f"""(
    SELECT selection, (row_number() OVER newest_first)::INT AS row_no, * EXCLUDE (selection)
    FROM (SELECT unnest([symbol, NULL]) AS selection, * FROM {relation})
    WINDOW newest_first AS (PARTITION BY selection ORDER BY window_start DESC, {sql.LISTING_ORDER}))"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return each selection's latest bar, freshness and anomaly counts."""
    scratch_dir = new_scratch_path(spark, "dashboard")
    anomalies_path = f"{scratch_dir}/anomalies"
    replace_table(
        detect_anomalies(load(spark, data_dir, "minute_bars")), anomalies_path
    )
    return Dashboard(
        spark, table_path(data_dir, "minute_bars"), anomalies_path, scratch_dir
    ).refresh()["summary"]


DASHBOARD_REFRESH_SQL = f"""
WITH bars AS {_rank_per_selection_sql(sql.SCORED_BARS)}
SELECT selection, close_price, price_change, price_change_pct, total_volume, tick_count, totals.* EXCLUDE (chosen)
FROM bars JOIN (
    SELECT selection AS chosen, max(window_end) AS latest_window_end, count(anomaly_type) AS total_anomalies,
           count(*) FILTER (is_price) AS price_anomalies, count(*) FILTER (is_volume) AS volume_anomalies,
           count(*) FILTER (is_price AND is_volume) AS combined_anomalies
    FROM bars GROUP BY selection) totals ON selection IS NOT DISTINCT FROM chosen
WHERE row_no = 1
"""


def dashboard_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's tiles before any data arrives and after each day of bars is scored."""
    scratch_dir = new_scratch_path(spark, "live-dashboard")
    replay = DailyReplay(
        load(spark, data_dir, "minute_bars"),
        "window_start",
        f"{scratch_dir}/bars",
        TRADE_DATE,
    )
    dashboard = Dashboard(
        spark, replay.inbox.path, f"{scratch_dir}/anomalies", f"{scratch_dir}/dashboard"
    )

    def record_refresh(refresh_no: int) -> AppendTable:
        tiles = dashboard.tiles().selectExpr(f"{refresh_no} AS refresh_no", "*")
        refresh_log = AppendTable(spark, f"{scratch_dir}/refreshes", tiles.schema)
        refresh_log.append(tiles, refresh_no)
        return refresh_log

    refreshes = record_refresh(0)
    runner = Runner(f"{scratch_dir}/checkpoint", every=timedelta(0))
    replay.feed(
        start_anomalies(
            replay.stream(), runner, f"{scratch_dir}/anomalies", [replay.inbox.path]
        ),
        after_each=record_refresh,
    )
    return refreshes.read()


DASHBOARD_LIVE_REFRESH_SQL = f"""
WITH refreshes AS (
    SELECT day, (row_number() OVER (ORDER BY day))::INT AS refresh_no
    FROM (SELECT DISTINCT window_start::DATE AS day FROM minute_bars)),
flagged AS (
    SELECT refresh_no, selection, count(*) AS anomalies
    FROM (SELECT unnest([symbol, NULL]) AS selection, window_start FROM ({GOLD_ANOMALIES_STREAM_SQL}))
    JOIN refreshes ON window_start::DATE <= day GROUP BY ALL),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY refresh_no, selection) AS bar_count
    FROM (SELECT unnest([symbol, NULL]) AS selection, * FROM minute_bars) JOIN refreshes ON window_start::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY refresh_no, selection ORDER BY window_start DESC, {sql.LISTING_ORDER}) = 1)
SELECT newest.refresh_no, newest.selection, if(anomalies > 0, 'anomalies', 'no_anomalies') AS state, bar_count,
       coalesce(anomalies, 0) AS anomaly_count, window_end AS latest_window_end, {_TILE_LABELS_SQL}
FROM newest LEFT JOIN flagged
  ON newest.refresh_no = flagged.refresh_no AND newest.selection IS NOT DISTINCT FROM flagged.selection
UNION ALL SELECT 0, NULL, 'no_data', 0, 0, NULL, NULL, NULL, NULL, NULL, NULL
"""


def market_overview_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each symbol's latest bar as overview tile labels."""
    return views.build_overview_labels(load(spark, data_dir, "minute_bars"))


MARKET_OVERVIEW_LABELS_SQL = f"""
SELECT symbol, exchange, window_start, {_TILE_LABELS_SQL}
FROM {_rank_per_selection_sql("minute_bars")} WHERE row_no = 1 AND selection IS NOT NULL
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, percent change and volume chart points for each selection's latest 30 bars."""
    return views.get_chart_points_per_selection(
        views.get_latest_per_selection(load(spark, data_dir, "minute_bars"))
    )


CHART_SERIES_SQL = f"""
SELECT selection,
       (row_number() OVER (PARTITION BY selection ORDER BY window_start, {sql.LISTING_ORDER}))::INT AS point_no,
       symbol, exchange, window_start, close_price, price_change_pct, total_volume
FROM {_rank_per_selection_sql("minute_bars")} WHERE row_no <= 30
"""


def recent_bars(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    limit: int = views.DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return the latest bars for the market or one symbol, omitting columns missing from the stored table."""
    return views.get_recent_bars(
        read_stored_columns(spark, table_path(data_dir, "minute_bars"), BAR_SCHEMA),
        symbol,
        limit,
    )


RECENT_BARS_SQL = f"""
SELECT * EXCLUDE (selection, window_end)
FROM {_rank_per_selection_sql("minute_bars")} WHERE selection IS NULL AND row_no <= 30
"""


def latest_records(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return a compact table of the ten latest bars for the market or one symbol."""
    return views.get_latest_records(
        read_stored_columns(spark, table_path(data_dir, "minute_bars"), BAR_SCHEMA),
        symbol,
    )


LATEST_RECORDS_SQL = (
    f"SELECT * EXCLUDE (avg_price) FROM ({RECENT_BARS_SQL}) WHERE row_no <= 10"
)


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 anomalies for each selection."""
    return views.get_latest_per_selection(
        detect_anomalies(load(spark, data_dir, "minute_bars"))
    )


RECENT_ANOMALIES_SQL = (
    f"SELECT * FROM {_rank_per_selection_sql(sql.ANOMALIES)} WHERE row_no <= 30"
)


def symbol_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct symbols for the symbol filter."""
    return views.symbols(load(spark, data_dir, "minute_bars"))


SYMBOL_CHOICES_SQL = "SELECT DISTINCT symbol FROM minute_bars ORDER BY symbol"


def anomaly_breakdown(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """One row with the total, price, volume and combined anomalies of the market or of one symbol."""
    bars = views.filter_by_symbol(load(spark, data_dir, "minute_bars"), symbol)
    return views.compute_anomaly_breakdown(detect_anomalies(bars))


ANOMALY_BREAKDOWN_SQL = f"""
SELECT count(anomaly_type) AS total_anomalies, count(*) FILTER (is_price) AS price_anomalies,
       count(*) FILTER (is_volume) AS volume_anomalies, count(*) FILTER (is_price AND is_volume) AS combined_anomalies
FROM {sql.SCORED_BARS}
"""
