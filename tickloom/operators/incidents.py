"""Anomaly analysis: sessionization, forward returns, surrounding ticks and threshold sweeps."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, MINUTE, to_micros, period_index
from tickloom.functions.numbers import percent_change
from tickloom.operators.anomalies import (
    IS_PRICE_ANOMALY,
    IS_VOLUME_ANOMALY,
    is_price_move,
)
from tickloom.operators.bars import aggregate_ohlcv, with_price_change
from tickloom.operators.joins import lookup_side
from tickloom.operators.ordered import (
    BAR_BLOCK_DURATION,
    BLOCK_COL,
    IS_ORIGINAL_COL,
    assign_overlapping_blocks,
)
from tickloom.schemas import BAR_KEY, LISTING_KEY
from tickloom.settings import DEFAULTS, Settings


def sessionize_anomalies(
    anomalies: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Group each symbol's anomalies that start at most ``max_gap`` apart into episodes, across all exchanges.

    Episodes are first built within each UTC date. Only those close enough to midnight to span dates, at most
    two per date, are then merged by symbol.
    """
    gap_micros = to_micros(max_gap)
    day_micros = to_micros(DAY)
    initial_episodes = anomalies.selectExpr(
        "symbol",
        "window_start AS episode_start",
        "window_end AS episode_end",
        "unix_micros(window_start) AS last_start",
        "1 AS anomaly_count",
        f"int({IS_PRICE_ANOMALY}) AS price_anomalies",
        f"int({IS_VOLUME_ANOMALY}) AS volume_anomalies",
        "total_volume",
        "abs(price_change_pct) AS peak_move_pct",
    )
    day_index = period_index("episode_start", DAY)
    is_far_from_midnight = F.expr(
        f"pmod(unix_micros(episode_start), {day_micros}L) >= {gap_micros}L AND pmod(last_start, {day_micros}L) < {day_micros - gap_micros}L"
    )
    daily_episodes = _merge_runs(initial_episodes, day_index, gap_micros)
    return _merge_runs(
        daily_episodes, F.when(is_far_from_midnight, day_index), gap_micros
    ).drop("last_start")


def _merge_runs(runs: DataFrame, block: Column, gap_micros: int) -> DataFrame:
    block_window = Window.partitionBy("symbol", BLOCK_COL).orderBy("episode_start")
    boundary_count = F.expr(
        f"count_if(unix_micros(episode_start) - previous_start > {gap_micros}L)"
    )
    return (
        runs.withColumn(BLOCK_COL, block)
        .withColumn("previous_start", F.lag("last_start").over(block_window))
        .withColumn("episode_no", boundary_count.over(block_window))
        .groupBy("symbol", BLOCK_COL, "episode_no")
        .agg(
            *alias_columns(
                episode_start="min(episode_start)",
                episode_end="max(episode_end)",
                last_start="max(last_start)",
                anomaly_count="sum(anomaly_count)",
                price_anomalies="sum(price_anomalies)",
                volume_anomalies="sum(volume_anomalies)",
                total_volume="sum(total_volume)",
                peak_move_pct="max(peak_move_pct)",
            )
        )
        .drop(BLOCK_COL, "episode_no")
    )


def sweep_thresholds(
    scored_bars: DataFrame,
    price_thresholds: Sequence[float] = (0.5, 1, 2, 3),
    volume_thresholds: Sequence[float] = (2, 3, 5, 10),
) -> DataFrame:
    """Count the classified bars that each pair of price and volume thresholds would flag.

    Bars are pre-aggregated by the highest thresholds they reach, so only the counts are exploded across the grid.
    """

    def build_threshold_bucket_sql(metric: str, thresholds: Sequence[float]) -> str:
        cases = " ".join(
            f"WHEN {metric} >= {level}D THEN {level}D"
            for level in sorted(thresholds)[::-1]
        )
        return f"CASE {cases} ELSE double('-Infinity') END"

    bucket_cols = alias_columns(
        price_level=build_threshold_bucket_sql(
            "abs(price_change_pct)", price_thresholds
        ),
        volume_level=build_threshold_bucket_sql("volume_ratio", volume_thresholds),
    )
    # A zero-count placeholder row keeps the full grid in the result when the input is empty.
    placeholder_df = scored_bars.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS count"
    )
    grid_sql = ", ".join(
        f"({price}D, {volume}D)"
        for price, volume in product(price_thresholds, volume_thresholds)
    )
    return (
        scored_bars.groupBy("symbol", *bucket_cols)
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr(
            "*", f"inline(array({grid_sql})) AS (price_threshold, volume_threshold)"
        )
        .selectExpr(
            "*",
            "price_level >= price_threshold AS price",
            "volume_level >= volume_threshold AS volume",
        )
        .groupBy("price_threshold", "volume_threshold")
        .agg(
            *alias_columns(
                price_only="sum(IF(price AND NOT volume, count, 0))",
                volume_only="sum(IF(volume AND NOT price, count, 0))",
                price_and_volume="sum(IF(price AND volume, count, 0))",
                flagged_symbols="count(DISTINCT IF(price OR volume, symbol, NULL))",
                flagged_share="coalesce(try_divide(sum(IF(price OR volume, count, 0)), sum(count)), 0)",
            )
        )
    )


def compute_forward_returns(
    scored_bars: DataFrame, horizons: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Compute the return from each anomalous bar to its listing's last bar within each horizon, in minutes."""
    output_cols = (*BAR_KEY, "anomaly_type", "price_change_pct")
    close_prices = scored_bars.select(
        *output_cols,
        "close_price",
        period_index("window_start", MINUTE).alias("minute"),
    )
    block_window = Window.partitionBy(*LISTING_KEY, BLOCK_COL).orderBy("minute")
    return (
        assign_overlapping_blocks(
            close_prices,
            "window_start",
            BAR_BLOCK_DURATION,
            look_ahead=max(horizons) * MINUTE,
        )
        .withColumns(
            {
                f"close_{h}": F.last("close_price").over(
                    block_window.rangeBetween(1, h)
                )
                for h in horizons
            }
        )
        .filter(f"{IS_ORIGINAL_COL} AND anomaly_type IS NOT NULL")
        .select(
            *output_cols,
            *(
                percent_change(f"close_{h}", "close_price").alias(f"return_{h}_pct")
                for h in horizons
            ),
        )
    )


def get_ticks_around_price_moves(
    ticks: DataFrame, settings: Settings = DEFAULTS, context_minutes: int = 2
) -> DataFrame:
    """For each minute with a price anomaly, return the symbol's ticks in it and ``context_minutes`` either side.

    Anomalies are rare, so each is exploded to one row per covered minute, turning the range join into an
    equi-join on symbol and minute.
    """
    anomaly_minutes = (
        with_price_change(aggregate_ohlcv(ticks))
        .filter(is_price_move(settings))
        .selectExpr(
            *BAR_KEY,
            f"explode(sequence({-context_minutes}, {context_minutes})) AS distance",
        )
        .withColumn("minute", period_index("window_start", MINUTE) + F.col("distance"))
    )
    ticks_with_minute = ticks.withColumnRenamed("exchange", "tick_exchange").withColumn(
        "minute", period_index("event_time", MINUTE)
    )
    return ticks_with_minute.join(
        lookup_side(anomaly_minutes), ["symbol", "minute"]
    ).selectExpr(
        *BAR_KEY,
        "event_time",
        "CASE WHEN distance < 0 THEN 'before' WHEN distance = 0 THEN 'during' ELSE 'after' END AS phase",
        "tick_exchange",
        "price",
        "volume",
    )
