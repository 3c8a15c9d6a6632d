"""Approximate queries with known error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.similarity import find_nearest_symbols
from tickloom.operators import sketches
from tickloom.operators.returns import stock_returns
from tickloom.plans.runs import process_backlog
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.sinks import replace_table
from tickloom.sources.tables import load, load_stream
from tickloom.streaming.upserts import HotSymbols


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick volume percentiles per symbol, for setting block trade thresholds."""
    return sketches.estimate_volume_percentiles(load(spark, data_dir, "silver_ticks"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's ingestion latency in microseconds, per hour and overall."""
    return sketches.estimate_arrival_delays(load(spark, data_dir, "bronze_ticks"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event ID, symbol and tick key counts per date and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_distinct_sketches(
        load(spark, data_dir, "bronze_ticks")
    )
    return sketches.estimate_distinct_counts(
        replace_table(daily_sketches, new_scratch_path(spark, "daily-sketches"))
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for about 2% or more of the tick stream and could cause partition skew."""
    scratch_dir = new_scratch_path(spark, "hot-symbols")
    tracker = HotSymbols(spark, f"{scratch_dir}/counters")
    process_backlog(
        tracker.start, load_stream(spark, data_dir, "bronze_ticks"), scratch_dir
    )
    return tracker.read()


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five nearest neighbours across the market by similarity of one-minute returns."""
    return find_nearest_symbols(stock_returns(load(spark, data_dir, "minute_bars")))
