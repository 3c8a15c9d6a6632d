"""Summary reports over the bar and anomaly tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.numbers import REPORT_DECIMALS, round_mean
from tickloom.operators.ranking import get_top_n, with_global_row_number
from tickloom.schemas import LISTING_KEY

TOP_BARS_LIMIT = 10


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort rows by ``measure`` in descending order, breaking ties by symbol."""
    return df.orderBy(F.desc(measure), "symbol")


def symbol_summary(bars: DataFrame) -> DataFrame:
    """Aggregate price and volume per symbol, highest volume first. The mean price weights all bars equally."""
    aggregates = alias_columns(
        avg_price=round_mean("avg(avg_price)", REPORT_DECIMALS),
        lowest_price=f"round(min(low_price), {REPORT_DECIMALS})",
        highest_price=f"round(max(high_price), {REPORT_DECIMALS})",
        total_volume="sum(total_volume)",
        bar_count="count(*)",
    )
    return sort_by_measure_desc(bars.groupBy("symbol").agg(*aggregates), "total_volume")


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per symbol, highest count first. Symbols without anomalies are omitted."""
    return sort_by_measure_desc(
        anomalies.groupBy("symbol").agg(*alias_columns(anomaly_count="count(*)")),
        "anomaly_count",
    )


def build_symbol_scorecard(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Join :func:`symbol_summary` with :func:`anomaly_counts` and rank the symbols by volume."""
    joined = summary.join(counts, "symbol", "left")
    return with_global_row_number(
        joined, [F.desc("total_volume"), "symbol"], "volume_rank"
    ).selectExpr(
        "symbol",
        "avg_price",
        "lowest_price",
        "highest_price",
        "total_volume",
        "volume_rank",
        "bar_count",
        "coalesce(anomaly_count, 0) AS anomaly_count",
    )


def get_top_bars(
    bars: DataFrame, measure: str, limit: int = TOP_BARS_LIMIT
) -> DataFrame:
    """Return the top bars by ``measure``, breaking ties by earliest start, then symbol and exchange."""
    top_bars = get_top_n(bars, [F.desc(measure), "window_start", *LISTING_KEY], limit)
    return top_bars.selectExpr(
        "row_no", "symbol", "window_start", "window_end", measure
    )


def record_counts(bars: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return a single row with the row counts of the bar and anomaly tables."""
    anomaly_count = anomalies.selectExpr("count(*)").scalar()
    return bars.selectExpr("count(*) AS bar_count").withColumn(
        "anomaly_count", anomaly_count
    )


def compute_market_kpis(bars: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return a single row with the stock, bar and anomaly counts and the total volume."""
    totals = bars.selectExpr(
        "count(DISTINCT symbol) AS stocks_tracked",
        "count(*) AS bar_count",
        "coalesce(sum(total_volume), 0) AS total_volume",
    )
    anomaly_count = anomalies.selectExpr("count(*)").scalar().alias("anomaly_count")
    return totals.select("stocks_tracked", "bar_count", anomaly_count, "total_volume")
