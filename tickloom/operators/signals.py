"""Detectors that compare each bar with its listing's rolling or historical baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, MINUTE, day_slot, period_index, utc_date
from tickloom.functions.numbers import percent_change, meets_threshold
from tickloom.operators.anomalies import is_price_move
from tickloom.operators.ordered import (
    BAR_BLOCK_DURATION,
    BLOCK_COL,
    IS_ORIGINAL_COL,
    with_bounded_window_columns,
    with_running_totals,
)
from tickloom.operators.returns import compute_blocked_returns, returns_window
from tickloom.schemas import BAR_KEY, LISTING_KEY
from tickloom.settings import DEFAULTS, Settings

_ZSCORE_MEASURES = {"price": "price_change_pct", "volume": "total_volume"}


def detect_zscore_outliers(
    bars: DataFrame, history: int = 30, min_history: int = 10, threshold: float = 3.0
) -> DataFrame:
    """Return one row per bar and measure whose absolute z-score against preceding bars is at least ``threshold``."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-history, -1)
        columns = {"history_bars": F.count("*").over(trailing_window).cast("int")}
        for measure, column in _ZSCORE_MEASURES.items():
            columns[f"{measure}_mean"] = F.avg(column).over(trailing_window)
            columns[f"{measure}_spread"] = F.stddev_samp(column).over(trailing_window)
        return columns

    zscore_structs = ", ".join(
        f"""named_struct('measure', '{measure}', 'observed', double({column}),
                         'z_score', try_divide({column} - {measure}_mean, {measure}_spread))"""
        for measure, column in _ZSCORE_MEASURES.items()
    )
    bar_measures = bars.selectExpr(*BAR_KEY, *_ZSCORE_MEASURES.values())
    return (
        with_bounded_window_columns(
            bar_measures,
            LISTING_KEY,
            "window_start",
            BAR_BLOCK_DURATION,
            build_rolling_stats,
            before=history,
        )
        .selectExpr(*BAR_KEY, f"inline(array({zscore_structs}))", "history_bars")
        .filter(f"history_bars >= {min_history} AND abs(z_score) >= {threshold}D")
    )


def moving_average_outliers(
    bars: DataFrame, history: int = 20, threshold: float = 2.0
) -> DataFrame:
    """Return bars that close at least ``threshold`` percent from the mean close of the previous ``history`` bars."""

    def build_moving_average(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-history, -1)
        return {
            "moving_average": F.avg("close_price").over(trailing_window),
            "_bars": F.count("*").over(trailing_window),
        }

    closes = bars.selectExpr(*BAR_KEY, "close_price")
    return (
        with_bounded_window_columns(
            closes,
            LISTING_KEY,
            "window_start",
            BAR_BLOCK_DURATION,
            build_moving_average,
            before=history,
        )
        .filter(f"_bars = {history}")
        .drop("_bars")
        .withColumn("deviation_pct", percent_change("close_price", "moving_average"))
        .filter(meets_threshold("deviation_pct", threshold))
    )


def volatility_bursts(
    bars: DataFrame,
    minutes: int = 30,
    min_recent: int = 10,
    min_usual: int = 30,
    multiple: float = 2.0,
) -> DataFrame:
    """Compare each bar's rolling volatility over the last ``minutes`` with the volatility of all earlier returns."""
    trailing_window = returns_window().rangeBetween(1 - minutes, 0)
    rolling_stats = compute_blocked_returns(
        bars, look_back=(minutes - 1) * MINUTE
    ).withColumns(
        {
            "return_count": F.count("*").over(trailing_window).cast("int"),
            "volatility": F.stddev_samp("log_return").over(trailing_window),
        }
    )
    # Avoid double counting: a return copied to the next block counts only there, where it leaves the rolling window.
    deduped_return_sql = f"IF(minute + {minutes} <= ({BLOCK_COL} + 1) * {BAR_BLOCK_DURATION // MINUTE}, log_return, NULL)"
    baseline_stats = with_running_totals(
        rolling_stats,
        LISTING_KEY,
        block=F.col(BLOCK_COL),
        position=F.col("minute"),
        totals={
            "n": (F.sum, F.expr(f"int({deduped_return_sql} IS NOT NULL)")),
            "total": (F.sum, F.expr(deduped_return_sql)),
            "squares": (F.sum, F.expr(f"{deduped_return_sql} * log_return")),
            "lowest": (F.min, F.expr(deduped_return_sql)),
            "highest": (F.max, F.expr(deduped_return_sql)),
        },
        behind=minutes,
    )
    stddev_sql = "IF(lowest = highest, 0, sqrt(greatest(squares - total * total / n, 0) / (n - 1)))"
    return (
        baseline_stats.filter(f"{IS_ORIGINAL_COL} AND return_count >= {min_recent}")
        .selectExpr(
            *BAR_KEY,
            "return_count",
            "volatility",
            f"IF(n >= {min_usual}, {stddev_sql}, NULL) usual_volatility",
        )
        .selectExpr(
            "*",
            f"(usual_volatility > 0 AND volatility >= {multiple}D * usual_volatility) IS TRUE AS is_burst",
        )
    )


def detect_price_jumps(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return bars whose change from the listing's previous same-day close meets the price anomaly threshold."""
    daily_window = Window.partitionBy(
        *LISTING_KEY, period_index("window_start", DAY)
    ).orderBy("window_start")
    minute = period_index("window_start", MINUTE)
    return (
        bars.withColumns(
            {
                "previous_close": F.lag("close_price").over(daily_window),
                "minutes_apart": (minute - F.lag(minute).over(daily_window)).cast(
                    "int"
                ),
            }
        )
        .withColumns(
            {
                "move_pct": percent_change("close_price", "previous_close"),
                "missed_in_bar": ~is_price_move(settings),
            }
        )
        .filter(meets_threshold("move_pct", settings.price_threshold))
        .selectExpr(
            *BAR_KEY,
            "previous_close",
            "close_price",
            "move_pct",
            "minutes_apart",
            "missed_in_bar",
        )
    )


def detect_seasonal_volume_spikes(
    bars: DataFrame, settings: Settings = DEFAULTS, min_history: int = 10
) -> DataFrame:
    """Detect volume spikes relative to the listing's mean volume in the same 15-minute slot on all earlier dates."""
    # A struct join key makes the join null-safe on exchange.
    slotted_bars = bars.select(
        *BAR_KEY,
        "total_volume",
        F.struct(*LISTING_KEY, day_slot("window_start").alias("slot")).alias("season"),
        period_index("window_start", DAY).alias("day"),
    )
    prior_days_window = (
        Window.partitionBy("season")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baselines = (
        slotted_bars.groupBy("season", "day")
        .agg(*alias_columns(bars="count(*)", volume="sum(total_volume)"))
        .withColumns(
            {
                "bars": F.sum("bars").over(prior_days_window),
                "volume": F.sum("volume").over(prior_days_window),
            }
        )
        .filter(f"bars >= {min_history} AND volume > 0")
        .selectExpr(
            "season", "day", "volume / bars AS slot_avg_volume", "bars AS history_bars"
        )
    )
    return (
        slotted_bars.join(baselines, ["season", "day"])
        .drop("season", "day")
        .selectExpr("*", "total_volume / slot_avg_volume AS volume_ratio")
        .filter(F.col("volume_ratio") >= settings.volume_threshold)
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and the share of variance due to jumps, per listing and UTC date.

    Bipower variation, the sum of products of consecutive absolute returns, estimates the variance excluding
    jumps (Barndorff-Nielsen and Shephard, Journal of Financial Econometrics, 2004).
    """
    window = returns_window()
    abs_returns = compute_blocked_returns(bars).withColumns(
        {"size": F.abs("log_return"), "day": utc_date("window_start")}
    )
    is_consecutive = (F.lag("minute").over(window) == F.col("minute") - 1) & (
        F.lag("day").over(window) == F.col("day")
    )
    return (
        abs_returns.withColumn(
            "product",
            F.when(is_consecutive, F.col("size") * F.lag("size").over(window)),
        )
        .groupBy(*LISTING_KEY, "day")
        .agg(
            *alias_columns(
                returns="count(*)",
                variance="sum(size * size)",
                smooth="pi() / 2 * count(*) * avg(product)",
            )
        )
        .selectExpr(
            *LISTING_KEY,
            "day AS trade_date",
            "returns AS return_count",
            "sqrt(variance) AS volatility",
            "IF(smooth > variance, 0, 1 - try_divide(smooth, variance)) AS jump_share",
        )
    )
