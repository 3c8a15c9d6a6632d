"""Views for the market dashboard.

A *selection* is a value of the symbol filter: one symbol, or null for the whole market. Functions that
take a ``symbol`` compute one selection; those named ``..._per_selection`` compute all of them at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.labels import format_money, format_percent, format_quantity
from tickloom.operators.anomalies import (
    IS_COMBINED_ANOMALY,
    IS_PRICE_ANOMALY,
    IS_VOLUME_ANOMALY,
)
from tickloom.operators.ranking import SortOrder, get_top_n, get_top_n_per_group
from tickloom.schemas import (
    ANOMALY_SCHEMA,
    BAR_SCHEMA,
    BAR_KEY,
    LISTING_KEY,
    LONG,
    STRING,
    schema,
)

DEFAULT_ROW_LIMIT = 30
LATEST_RECORDS_LIMIT = 10

OVERVIEW_COLUMNS = (
    "close_price",
    "price_change",
    "price_change_pct",
    "total_volume",
    "tick_count",
)
CHART_COLUMNS = ("close_price", "price_change_pct", "total_volume")
RECENT_BAR_COLUMNS = tuple(name for name in BAR_SCHEMA.names if name != "window_end")

_ANOMALY_COUNT_AGGREGATES = {
    "total_anomalies": "count(anomaly_type)",
    "price_anomalies": f"count_if({IS_PRICE_ANOMALY})",
    "volume_anomalies": f"count_if({IS_VOLUME_ANOMALY})",
    "combined_anomalies": f"count_if({IS_COMBINED_ANOMALY})",
}

SYMBOL_COUNTS_SCHEMA = schema(
    symbol=STRING, bar_count=LONG, **dict.fromkeys(_ANOMALY_COUNT_AGGREGATES, LONG)
)


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Filter rows to one symbol, or return all rows if ``symbol`` is ``None``."""
    return df if symbol is None else df.filter(F.col("symbol") == symbol)


def get_available_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the requested order."""
    existing_columns = set(df.columns)
    return [name for name in columns if name in existing_columns]


def _latest_first_order(df: DataFrame) -> SortOrder:
    return [F.desc("window_start"), *get_available_columns(df, LISTING_KEY)]


def symbols(bars: DataFrame) -> DataFrame:
    """Return the sorted, distinct symbols for the symbol filter."""
    return bars.select("symbol").dropna().distinct().orderBy("symbol")


def _get_recent_rows(
    df: DataFrame, columns: Sequence[str], symbol: str | None, limit: int
) -> DataFrame:
    latest_rows = get_top_n(
        filter_by_symbol(df, symbol), _latest_first_order(df), limit
    )
    return latest_rows.selectExpr("row_no", *get_available_columns(df, columns))


def get_recent_bars(
    bars: DataFrame, symbol: str | None = None, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return a selection's latest bars, numbered newest first."""
    return _get_recent_rows(bars, RECENT_BAR_COLUMNS, symbol, limit)


def get_latest_records(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return a selection's ten latest bars, without ``avg_price``."""
    return get_recent_bars(bars, symbol, LATEST_RECORDS_LIMIT).drop("avg_price")


def get_recent_anomalies(
    anomalies: DataFrame, symbol: str | None = None, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return a selection's latest anomalies, numbered newest first."""
    return _get_recent_rows(anomalies, ANOMALY_SCHEMA.names, symbol, limit)


def build_market_overview(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return the metrics of a selection's latest bar as raw values and formatted tile labels."""
    return (
        _get_recent_rows(bars, [*BAR_KEY, *OVERVIEW_COLUMNS], symbol, 1)
        .drop("row_no")
        .select("*", *format_tile_labels(bars))
    )


def get_chart_points(
    bars: DataFrame, symbol: str | None = None, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the price, percent change and volume of a selection's latest bars, numbered oldest first."""
    latest_bars = _get_recent_rows(
        bars, [*BAR_KEY, *CHART_COLUMNS], symbol, limit
    ).drop("row_no")
    points = get_top_n(
        latest_bars,
        ["window_start", *get_available_columns(bars, LISTING_KEY)],
        limit,
        "point_no",
    )
    return points.selectExpr("point_no", *latest_bars.columns)


def compute_anomaly_breakdown(
    anomalies: DataFrame, symbol: str | None = None
) -> DataFrame:
    """Return a single row of anomaly counts for a selection, where total = price + volume - combined."""
    return filter_by_symbol(anomalies, symbol).agg(
        *alias_columns(**_ANOMALY_COUNT_AGGREGATES)
    )


def compute_freshness(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return a single row with the end time of a selection's latest bar."""
    return filter_by_symbol(bars, symbol).selectExpr(
        "max(window_end) AS latest_window_end"
    )


def get_latest_per_selection(
    df: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest bars or anomalies for each selection, numbered newest first."""
    sort_order = _latest_first_order(df)
    per_symbol = get_top_n_per_group(df, ["symbol"], sort_order, limit)
    # The market-wide top N is a subset of the per-symbol top N, so both branches share one shuffle.
    whole_market = get_top_n(per_symbol, sort_order, limit)
    return per_symbol.selectExpr(
        "symbol AS selection", "row_no", *df.columns
    ).unionByName(
        whole_market.selectExpr("string(NULL) AS selection", "row_no", *df.columns)
    )


def get_chart_points_per_selection(latest_bars: DataFrame) -> DataFrame:
    """Compute :func:`get_chart_points` for each selection from the output of :func:`get_latest_per_selection`."""
    oldest_first = Window.partitionBy("selection").orderBy(
        "window_start", *get_available_columns(latest_bars, LISTING_KEY)
    )
    return latest_bars.select(
        "selection",
        F.row_number().over(oldest_first).alias("point_no"),
        *get_available_columns(latest_bars, [*BAR_KEY, *CHART_COLUMNS]),
    )


def aggregate_symbol_counts(
    bars: DataFrame, anomalies: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Count bars and anomalies per symbol and add the results to ``previous_counts``."""
    return (
        bars.groupBy("symbol")
        .agg(*alias_columns(bar_count="count(*)"))
        .unionByName(
            anomalies.groupBy("symbol").agg(
                *alias_columns(**_ANOMALY_COUNT_AGGREGATES)
            ),
            allowMissingColumns=True,
        )
        .unionByName(previous_counts)
        .groupBy("symbol")
        .agg(*_build_count_sum_columns())
    )


def _build_count_sum_columns() -> list[Column]:
    return alias_columns(
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("bar_count", *_ANOMALY_COUNT_AGGREGATES)
        }
    )


def build_summary_per_selection(latest_bars: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the overview metrics, freshness and counts for each selection with at least one bar.

    Expects bars from :func:`get_latest_per_selection` and counts from :func:`aggregate_symbol_counts`.
    """
    overview = latest_bars.filter("row_no = 1").selectExpr(
        "selection",
        *get_available_columns(latest_bars, [*OVERVIEW_COLUMNS, "window_end"]),
    )
    return (
        overview.join(
            counts.rollup("symbol").agg(*_build_count_sum_columns()),
            F.expr("selection <=> symbol"),
        )
        .drop("symbol")
        .withColumnRenamed("window_end", "latest_window_end")
    )


def build_tiles_per_selection(summary: DataFrame) -> DataFrame:
    """Return each selection's ``state``, counts and labels. The market-wide row is present even with no bars."""
    whole_market = summary.sparkSession.sql("SELECT true AS is_market")
    return (
        summary.withColumn("is_market", F.col("selection").isNull())
        .filter("is_market")
        .join(whole_market, "is_market", "right")
        .unionByName(summary.filter("selection IS NOT NULL"), allowMissingColumns=True)
        .select(
            "selection",
            *alias_columns(
                state="IF(bar_count > 0, IF(total_anomalies > 0, 'anomalies', 'no_anomalies'), 'no_data')",
                bar_count="coalesce(bar_count, 0)",
                anomaly_count="coalesce(total_anomalies, 0)",
            ),
            *get_available_columns(summary, ["latest_window_end"]),
            *format_tile_labels(summary),
        )
    )


def format_tile_labels(bars: DataFrame) -> list[Column]:
    """Return formatted overview tile labels for the metric columns present in ``bars``."""
    labels = alias_columns(
        price_label=format_money("close_price"),
        change_label=format_money("price_change"),
        change_pct_label=format_percent("price_change_pct"),
        volume_label=format_quantity("total_volume"),
        ticks_label="string(tick_count)",
    )
    return [
        label
        for column, label in zip(OVERVIEW_COLUMNS, labels)
        if column in bars.columns
    ]


def build_overview_labels(bars: DataFrame) -> DataFrame:
    """Format each symbol's latest bar as overview tile labels."""
    return get_top_n_per_group(bars, ["symbol"], _latest_first_order(bars), 1).select(
        *BAR_KEY, *format_tile_labels(bars)
    )
