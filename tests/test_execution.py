"""Tests for query execution: predicate pushdown, shuffles and data skew handling."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FileStreamHarness,
    assert_same_rows,
    get_physical_plan,
    tick,
    values,
)
from tickloom import catalog
from tickloom.operators import joins, views
from tickloom.operators.baselines import with_running_baseline
from tickloom.operators.cleaning import clean_ticks
from tickloom.operators.price_checks import outlying_ticks
from tickloom.operators.ranking import get_top_n_per_group
from tickloom.operators.returns import stock_returns
from tickloom.operators.signals import moving_average_outliers, volatility_bursts
from tickloom.operators.trend import label_trends
from tickloom.schemas import BAR_SCHEMA, TICK_SCHEMA
from tickloom.session import SHUFFLE_PARTITIONS_CONF, configured
from tickloom.sources.sinks import upsert_rows, replace_table
from tickloom.sources.tables import empty_table, load, read_table
from tickloom.streaming.runner import ROCKSDB_STATE_STORE_CONF
from tickloom.streaming.stages import start_bars


def test_clean_ticks_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(clean_ticks(load(spark, sample_dir, "bronze_ticks")))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "GreaterThan(price,0.0)" in pushed_filters
        and "GreaterThanOrEqual(volume,0)" in pushed_filters
    )
    assert "partial_min_by" in plan and "ingested_at" not in plan


def test_view_pushes_down_filter_and_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        views.get_chart_points(load(spark, sample_dir, "minute_bars"), "AAA")
    )
    assert "EqualTo(symbol,AAA)" in plan and "TakeOrderedAndProject" in plan
    assert ") Exchange" not in plan and "high_price" not in plan


@pytest.mark.parametrize(
    "name", ["chart_series", "market_overview_labels", "daily_top_movers"]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(catalog.get_queries()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "ohlcv_bars",
        "wider_bars",
        "gap_filled_bars",
        "sudden_price_moves",
        "quote_history_to_ticks",
    ],
)
def test_query_uses_one_scan_and_one_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(catalog.get_queries()[name](spark, sample_dir))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "operator",
    [
        with_running_baseline,
        stock_returns,
        moving_average_outliers,
        volatility_bursts,
        label_trends,
        outlying_ticks,
    ],
)
def test_hot_symbol_rows_are_distributed_across_partitions(spark, operator):
    """Use a single listing with 60 one-minute rows in each of 200 weeks, carrying both bar and tick columns."""
    skewed_df = spark.range(12_000).selectExpr(
        "'HOT' AS symbol",
        "'NSE' AS exchange",
        "string(id) AS event_id",
        "timestamp_seconds(id div 60 * 7 * 86400 + id % 60 * 60) AS window_start",
        "window_start AS event_time",
        "IF(id % 3 = 0, 150D, 100D) AS close_price",
        "close_price AS price",
        "id AS total_volume",
    )
    with configured(
        spark,
        {
            SHUFFLE_PARTITIONS_CONF: "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        partition_ids = values(
            operator(skewed_df)
            .select(F.spark_partition_id(), F.hash("*"))
            .toDF("task", "all"),
            "*",
        )
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 5


def test_lookup_side_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for text_length, is_broadcast in ((1, True), (2000, False)):
            lookup_df = joins.lookup_side(
                spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
            )
            joined_df = spark.range(100).join(lookup_df, "id")
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df),
                joined_df.count(),
            ) == (is_broadcast, 10)


def test_upsert_into_empty_table_skips_join(spark, sample_dir):
    ticks_df = load(spark, sample_dir, "silver_ticks")
    assert "Join" not in get_physical_plan(
        upsert_rows(empty_table(spark, TICK_SCHEMA), ticks_df, ["symbol", "event_time"])
    )


def test_parquet_timestamps_have_min_max_statistics_for_data_skipping(
    spark, sample_dir, tmp_path
):
    replace_table(
        load(spark, sample_dir, "minute_bars").select("window_start"), str(tmp_path)
    )
    column_metadata = (
        pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0).column(0)
    )
    assert (
        column_metadata.physical_type == "INT64"
        and column_metadata.statistics.has_min_max
    )


def test_bar_stream_resumes_from_rocksdb_state_store(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, TICK_SCHEMA)
    path = str(tmp_path / "bars")
    with configured(spark, ROCKSDB_STATE_STORE_CONF):
        for batch in ([tick("10:00:10", 1)], [tick("10:00:20", 2), tick("10:11", 3)]):
            harness.deliver(
                lambda silver_df, runner: start_bars(silver_df, runner, path), batch
            )
    assert list(harness.checkpoint.rglob("*.changelog"))
    assert values(read_table(spark, path, BAR_SCHEMA), "open_price", "close_price") == [
        (1, 2)
    ]


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    left_df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    right_df = spark.range(200).selectExpr(
        "IF(id < 10, -1, id) AS key", "id AS partner"
    )
    with configured(spark, {SHUFFLE_PARTITIONS_CONF: "64"}):
        salted_df, replicated_df = joins.salt_join_inputs(
            left_df, right_df, ["key"], "id"
        )
        assert (
            replicated_df.filter("key >= 0").count(),
            replicated_df.filter("key < 0").count(),
        ) == (190, 10 * 64)
        assert (
            salted_df.filter("key < 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 30
        )
        assert_same_rows(
            joins.salted_join(left_df, right_df, ["key"], "id"),
            left_df.join(right_df, "key"),
        )


def test_large_top_n_is_limited_per_partition_before_final_ranking(spark):
    result_df = get_top_n_per_group(
        spark.range(0, 9000, numPartitions=3).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        1001,
    )
    assert values(result_df, "id") == list(
        range(2002)
    ) and "SPARK_PARTITION_ID" in get_physical_plan(result_df)
