"""Reporting jobs: the gold report, dashboard tables and watchlist digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import reports, views
from tickloom.operators.peers import build_daily_digests
from tickloom.schemas import ANOMALY_SCHEMA, BAR_SCHEMA
from tickloom.sources.sinks import Partitioning, PlainTable, TableFolder
from tickloom.sources.tables import preview, read_stored_columns


def read_gold(
    spark: SparkSession, bars_path: str, anomalies_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the bar and anomaly tables written by either a stream or a backfill.

    A table that does not exist yet is treated as empty, and columns missing from a stored table are omitted.
    """
    return read_stored_columns(spark, bars_path, BAR_SCHEMA), read_stored_columns(
        spark, anomalies_path, ANOMALY_SCHEMA
    )


def write_report(
    bars: DataFrame, anomalies: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Print a preview of both tables, and write each report section as a named table under ``output_dir``."""
    preview(bars, "Bars")
    preview(anomalies, "Anomalies")
    sections = TableFolder(bars.sparkSession, output_dir).replace(
        symbol_summary=reports.symbol_summary(bars),
        busiest_bars=reports.get_top_bars(bars, "total_volume"),
        anomaly_counts=reports.anomaly_counts(anomalies),
        record_counts=reports.record_counts(bars, anomalies),
    )
    # Sort again, because Spark does not read a table's files back in write order.
    for name, measure in (
        ("symbol_summary", "total_volume"),
        ("anomaly_counts", "anomaly_count"),
    ):
        sections[name] = reports.sort_by_measure_desc(sections[name], measure)
    return sections


def build_dashboard_page(
    bars: DataFrame,
    anomalies: DataFrame,
    symbol: str | None = None,
    limit: int = views.DEFAULT_ROW_LIMIT,
) -> dict[str, DataFrame]:
    """Build the panels for one selection directly from the gold tables, keyed by title. Each has a bounded size."""
    return {
        "Market overview": views.build_market_overview(bars, symbol),
        "Charts": views.get_chart_points(bars, symbol, limit),
        "Bars": views.get_recent_bars(bars, symbol, limit),
        "Anomalies": views.get_recent_anomalies(anomalies, symbol, limit),
        "Anomaly summary": views.compute_anomaly_breakdown(anomalies, symbol),
        "Latest records": views.get_latest_records(bars, symbol),
        "Freshness": views.compute_freshness(bars, symbol),
    }


def write_digests(watchlists: DataFrame, anomalies: DataFrame, path: str) -> DataFrame:
    """Overwrite the date partitions that have digests in the outbox table at ``path``, and return the full table."""
    outbox = PlainTable(
        anomalies.sparkSession, path, Partitioning("trade_date", F.col("trade_date"))
    )
    return outbox.replace(build_daily_digests(watchlists, anomalies))
