"""Reporting queries over historical bars and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfill import rescore
from tickloom.jobs.reporting import write_report
from tickloom.operators import reports
from tickloom.operators.anomalies import detect_anomalies
from tickloom.plans import shared_sql as sql
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return each symbol's prices, volume, rank and record counts."""
    report_dir = new_scratch_path(spark, "report")
    bars = load(spark, data_dir, "minute_bars")
    sections = write_report(bars, rescore(bars, report_dir), report_dir)
    return reports.build_symbol_scorecard(
        sections["symbol_summary"], sections["anomaly_counts"]
    )


GOLD_REPORT_SQL = f"""
SELECT symbol, {sql.rounded_mean_sql("avg_price", 2)} AS avg_price,
       {sql.round_sql("min(low_price)", 2)} AS lowest_price, {sql.round_sql("max(high_price)", 2)} AS highest_price,
       sum(total_volume)::BIGINT AS total_volume,
       row_number() OVER (ORDER BY sum(total_volume) DESC, symbol) AS volume_rank,
       count(*) AS bar_count, count(anomaly_type) AS anomaly_count
FROM {sql.SCORED_BARS} GROUP BY symbol
"""


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the report's per-symbol price and volume summary, ordered by volume descending."""
    return reports.symbol_summary(load(spark, data_dir, "minute_bars"))


SYMBOL_SUMMARY_SQL = f"SELECT * EXCLUDE (volume_rank, anomaly_count) FROM ({GOLD_REPORT_SQL}) ORDER BY volume_rank"


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per symbol, highest count first. Symbols without anomalies are omitted."""
    return reports.anomaly_counts(
        detect_anomalies(load(spark, data_dir, "minute_bars"))
    )


ANOMALY_COUNTS_SQL = f"""
SELECT symbol, count(*) AS anomaly_count FROM {sql.ANOMALIES} GROUP BY symbol ORDER BY anomaly_count DESC, symbol
"""


def top_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bars with the highest traded volume."""
    return reports.get_top_bars(load(spark, data_dir, "minute_bars"), "total_volume")


TOP_VOLUME_BARS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_volume DESC, window_start, {sql.LISTING_ORDER}))::INT AS row_no,
       symbol, window_start, window_end, total_volume
FROM minute_bars QUALIFY row_no <= 10
"""


def top_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bars with the largest price increase, in currency units."""
    return reports.get_top_bars(load(spark, data_dir, "minute_bars"), "price_change")


TOP_PRICE_MOVES_SQL = f"""
SELECT (row_number() OVER (ORDER BY price_change DESC, window_start, {sql.LISTING_ORDER}))::INT AS row_no,
       symbol, window_start, window_end, price_change
FROM minute_bars QUALIFY row_no <= 10
"""


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: stocks tracked, bar count, anomaly count and total volume."""
    bars = load(spark, data_dir, "minute_bars")
    return reports.compute_market_kpis(bars, detect_anomalies(bars))


MARKET_KPIS_SQL = f"""
SELECT count(DISTINCT symbol) AS stocks_tracked, count(*) AS bar_count, count(anomaly_type) AS anomaly_count,
       coalesce(sum(total_volume), 0)::BIGINT AS total_volume
FROM {sql.SCORED_BARS}
"""
