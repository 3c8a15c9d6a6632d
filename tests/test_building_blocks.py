"""Test that operators that split hot keys to handle skew match their single-task reference implementations."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    make_dataframe,
    tick,
    values,
)
from tickloom.functions.clock import (
    MINUTE,
    day_slot,
    period_index,
    period_start,
    utc_date,
)
from tickloom.operators.baselines import compute_spike_free_baselines
from tickloom.operators.feed_audit import audit_offsets, find_spelling_variants
from tickloom.operators.graphs import connected_components, page_rank
from tickloom.operators.joins import salted_join
from tickloom.operators.ordered import (
    BLOCK_COL,
    IS_ORIGINAL_COL,
    assign_overlapping_blocks,
    with_bounded_window_columns,
    with_running_totals,
)
from tickloom.operators.ranking import (
    compute_exact_medians,
    get_top_n,
    with_global_row_number,
)
from tickloom.plans.quality import TOPIC_OFFSET_AUDIT_SQL
from tickloom.plans.signals import SPIKE_FREE_VOLUME_BASELINE_SQL
from tickloom.schemas import LANDED_TICK_SCHEMA, LONG, STRING, TIMESTAMP, schema
from tickloom.sources.tables import load


@pytest.fixture(scope="module")
def events(spark):
    """Build events with a dense key, a sparse key (empty or single-row blocks), a null key and a single-row key."""
    rng = random.Random(5)
    rows = [
        {
            "key": key,
            "time": at("23:30") + timedelta(seconds=second),
            "amount": int(rng.paretovariate(0.5)),
        }
        for key, num_rows in (("dense", 900), ("sparse", 40), (None, 200), ("lone", 1))
        for second in rng.sample(range(3600), num_rows)
    ]
    return make_dataframe(spark, rows, schema(key=STRING, time=TIMESTAMP, amount=LONG))


@pytest.mark.parametrize("behind", [0, 1])
def test_running_totals(events, behind):
    position = period_index("time", MINUTE)
    aggregations = {"total": (F.sum, F.col("amount")), "peak": (F.max, F.col("amount"))}
    window = (
        Window.partitionBy("key")
        .orderBy(position)
        .rangeBetween(Window.unboundedPreceding, -behind)
    )
    assert_same_rows(
        with_running_totals(
            events,
            ["key"],
            period_index("time", 5 * MINUTE),
            position,
            aggregations,
            behind,
        ),
        events.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregations.items()
            }
        ),
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (7, 0), (0, 3), (4, 2)])
def test_bounded_window_columns(events, before, after):
    def build_columns(window):
        return {
            "around": F.collect_list("amount")
            .over(window.rowsBetween(-before, after))
            .cast("string")
        }

    assert_same_rows(
        with_bounded_window_columns(
            events, ["key"], "time", MINUTE, build_columns, before, after
        ),
        events.withColumns(build_columns(Window.partitionBy("key").orderBy("time"))),
    )


@pytest.mark.parametrize(("back", "ahead"), [(30, 0), (0, 60), (150, 10)])
def test_overlapping_blocks(events, back, ahead):
    def rolling_sum(*keys):
        window = Window.partitionBy(*keys).orderBy(F.unix_seconds("time"))
        return F.sum("amount").over(window.rangeBetween(-back, ahead))

    blocks_df = assign_overlapping_blocks(
        events, "time", MINUTE, timedelta(seconds=back), timedelta(seconds=ahead)
    )
    assert_same_rows(
        blocks_df.withColumn("total", rolling_sum("key", BLOCK_COL))
        .filter(IS_ORIGINAL_COL)
        .drop(BLOCK_COL, IS_ORIGINAL_COL),
        events.withColumn("total", rolling_sum("key")),
    )


def test_global_row_number_is_contiguous_across_range_partitions(spark, events):
    order_by = [F.desc("amount"), "key", "time"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_global_row_number(events, order_by, "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        ranked_df,
        events.withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by)).cast("long")
        ),
    )


def test_top_n_requires_positive_limit(events):
    with pytest.raises(ValueError):
        get_top_n(events, ["time"], 0)


def test_exact_medians(events):
    keyed_df = events.withColumn("minute", period_index("time", MINUTE)).dropna()
    expected_df = keyed_df.groupBy("key", "minute").agg(
        F.median("amount").alias("middle")
    )
    assert_same_rows(
        compute_exact_medians(keyed_df, ["key", "minute"], "amount", "middle"),
        expected_df,
    )


def test_salted_join(events):
    right_df = events.filter("amount > 500").selectExpr("key", "time AS partner")
    assert_same_rows(
        salted_join(events, right_df, ["key"], "time"), events.join(right_df, "key")
    )


def test_connected_components_on_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(500, 501)]
    )
    edges_df = spark.createDataFrame(
        edges + [(b, a) for a, b in edges], "node long, neighbour long"
    )
    components = defaultdict(set)
    for node, component in values(connected_components(edges_df), "node", "component"):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        set(range(100, 400)),
        {500, 501},
    ]
    assert all(component in members for component, members in components.items())


def test_page_rank_matches_power_iteration(spark):
    weights = np.random.default_rng(6).choice([0, 0, 0, 1, 5], size=(12, 12)) * (
        1 - np.eye(12, dtype=int)
    )
    weights[:3] = weights[:, 2:4] = 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    ranks_df = page_rank(
        spark.range(12).toDF("node"),
        spark.createDataFrame(edges, ["source", "target", "weight"]),
        iterations=7,
    )
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected_scores = np.full(12, 1 / 12)
    for _ in range(7):
        expected_scores = 0.15 / 12 + 0.85 * expected_scores @ (
            out_weights / out_weights.sum(axis=1, keepdims=True)
        )
    _, in_degrees, actual_scores = zip(*values(ranks_df, "node", "in_degree", "score"))
    assert list(in_degrees) == list((weights > 0).sum(axis=0))
    np.testing.assert_allclose(actual_scores, expected_scores, rtol=1e-12)


def test_spike_removal_carries_state_across_chunks(spark, awkward_dir):
    actual_df = compute_spike_free_baselines(
        load(spark, awkward_dir, "minute_bars"), chunk_size=4
    )
    assert_same_rows(
        actual_df,
        connect_duckdb(awkward_dir)
        .sql(SPIKE_FREE_VOLUME_BASELINE_SQL)
        .to_arrow_table(),
    )


def test_offset_gaps_are_merged_across_offset_ranges(spark, awkward_dir):
    actual_df = audit_offsets(load(spark, awkward_dir, "tick_messages"), stretch_bits=7)
    assert_same_rows(
        actual_df,
        connect_duckdb(awkward_dir).sql(TOPIC_OFFSET_AUDIT_SQL).to_arrow_table(),
    )


def test_spelling_variants_match_python_reference(spark, sample_dir):
    edge_case_symbols = [
        "straße",
        "STRASSE",
        "Straße",
        "q.ns",
        "Q",
        "Q.NS.NS",
        "Q.NS\n",
        " Q",
        "Q.NS ",
        "ｑ ",
        None,
    ]
    bronze_df = load(spark, sample_dir, "bronze_ticks").union(
        make_dataframe(
            spark,
            [tick("10:00", symbol=symbol) for symbol in edge_case_symbols],
            LANDED_TICK_SCHEMA,
        )
    )
    variant_counts = defaultdict(Counter)
    for symbol in values(bronze_df.filter("symbol IS NOT NULL"), "symbol"):
        normalized = unicodedata.normalize("NFKC", symbol).strip(" \t\r\n")
        variant_counts[normalized.encode().upper().decode().removesuffix(".NS")][
            symbol
        ] += 1
    expected = [
        (
            symbol,
            canonical_form,
            max(sorted(spellings), key=spellings.get),
            count,
            count / spellings.total(),
        )
        for canonical_form, spellings in variant_counts.items()
        for symbol, count in spellings.items()
        if len(spellings) > 1
    ]
    actual_df = find_spelling_variants(bronze_df)
    assert values(actual_df, *actual_df.columns) == sorted(expected)


def test_time_functions_floor_pre_epoch_timestamps(spark):
    pre_epoch_df = spark.sql("SELECT timestamp_micros(-1) AS time")
    columns = (
        utc_date("time").cast("string"),
        day_slot("time"),
        F.unix_seconds(period_start("time", MINUTE)),
    )
    assert tuple(pre_epoch_df.select(*columns).first()) == ("1969-12-31", 95, -60)
