"""Approximate queries stay within their error bounds, measured against exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    FileStreamHarness,
    connect_duckdb,
    make_dataframe,
    to_pandas,
    load_returns,
    tick,
    to_unit_vectors,
    values,
)
from tickloom.models.similarity import (
    SIGNATURE_WORDS,
    SearchConfig,
    generate_candidate_pairs,
    find_nearest_symbols,
)
from tickloom.operators import sketches
from tickloom.plans import estimates
from tickloom.schemas import LANDED_TICK_SCHEMA
from tickloom.sources.sinks import SnapshotTable
from tickloom.streaming.upserts import HotSymbols


def assert_near_quantile(estimate, sample, quantile, rank_tolerance=0.002):
    sample = np.asarray(sample)
    assert estimate in sample
    assert (sample <= estimate).sum() >= (quantile - rank_tolerance) * len(sample)
    assert (sample < estimate).sum() <= (quantile + rank_tolerance) * len(sample)


def recall(neighbours: pd.DataFrame, returns: pd.DataFrame) -> float:
    """Validate cosine similarities and ranks, then return recall@5, counting ties with the true fifth neighbour."""
    vectors = to_unit_vectors(returns)
    similarity_matrix = vectors @ vectors.T
    assert set(neighbours["symbol"]) == set(vectors.index)
    hits = 0
    for symbol, rows in neighbours.sort_values("rank_no").groupby("symbol"):
        similarities = similarity_matrix[symbol].drop(symbol)
        assert list(rows["rank_no"]) == list(range(1, min(5, len(similarities)) + 1))
        assert (
            rows["neighbour"].is_unique and rows["similarity"].is_monotonic_decreasing
        )
        assert list(rows["similarity"]) == pytest.approx(
            list(similarities[rows["neighbour"]]), abs=1e-9
        )
        hits += (rows["similarity"] >= similarities.nlargest(5).min() - 1e-9).sum()
    return hits / len(neighbours)


def test_volume_percentiles(spark, data_dir):
    volumes = dict(
        connect_duckdb(data_dir)
        .sql("SELECT symbol, list(volume) FROM silver_ticks GROUP BY 1")
        .fetchall()
    )
    rows = estimates.approx_volume_percentiles(spark, data_dir).collect()
    assert {row.symbol: row.tick_count for row in rows} == {
        symbol: len(sample) for symbol, sample in volumes.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_quantile(estimate, volumes[row.symbol], quantile)


def test_arrival_delays(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""SELECT source, hour, list(delay)
           FROM (SELECT source, epoch(date_trunc('hour', ingested_at)) AS hour,
                        epoch_us(ingested_at) - epoch_us(event_time) AS delay FROM bronze_ticks)
           WHERE delay IS NOT NULL GROUP BY GROUPING SETS ((source, hour), (source))""")
    exact_delays = {
        (source, hour): delays for source, hour, delays in groups.fetchall()
    }
    result_df = estimates.approx_arrival_delay(spark, data_dir).selectExpr(
        "*", "unix_seconds(ingest_hour) hour"
    )
    for row in result_df.collect():
        delays = exact_delays.pop((row.source, row.hour))
        assert (row.tick_count, row.max_delay_us) == (len(delays), max(delays))
        assert_near_quantile(row.p50_us, delays, 0.5)
        assert_near_quantile(row.p99_us, delays, 0.99)
    assert not exact_delays


def test_distinct_counts(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT ingested_at::DATE AS day, count(*), count(DISTINCT event_id), count(DISTINCT symbol),
                  count(DISTINCT epoch_us(event_time) || ':' || symbol)
           FROM bronze_ticks GROUP BY ROLLUP (day)"""
    )
    exact_by_day = {day: counts for day, *counts in groups.fetchall()}
    for day, row_count, *approx_counts in estimates.approx_distinct_counts(
        spark, data_dir
    ).collect():
        exact_row_count, *exact_counts = exact_by_day.pop(day)
        assert row_count == exact_row_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not exact_by_day


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    ticks = [
        tick("10:00", symbol="", event_id=""),
        tick("10:00", symbol=None, event_id=None),
        tick(None),
    ]
    result_df = sketches.estimate_distinct_counts(
        sketches.build_daily_distinct_sketches(
            make_dataframe(spark, ticks, LANDED_TICK_SCHEMA)
        )
    )
    assert (
        values(result_df, "row_count", "event_ids", "symbols", "tick_keys")
        == [(3, 2, 2, 1)] * 2
    )


def assert_hot_symbols(rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    reported_symbols = {row.symbol for row in rows}
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.02 * total
    } <= reported_symbols
    for row in rows:
        assert row.total_ticks == total
        assert exact_counts[row.symbol] >= 0.015 * total
        assert abs(row.estimated_ticks - exact_counts[row.symbol]) <= 0.005 * total


def test_hot_symbols(spark, data_dir):
    counts = connect_duckdb(data_dir).sql(
        "SELECT symbol, count(*) FROM bronze_ticks WHERE symbol NOT NULL GROUP BY 1"
    )
    assert_hot_symbols(
        estimates.approx_hot_symbols(spark, data_dir).collect(), dict(counts.fetchall())
    )


def test_hot_symbol_state_stays_bounded_as_cardinality_grows(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    path = str(tmp_path / "counters")
    all_symbols = []
    for batch_id in range(3):
        symbols = (
            [f"rare{batch_id}-{n}" for n in range(900)]
            + ["STEADY"] * 20
            + ["LATE"] * 70 * (batch_id == 2)
        )
        all_symbols += symbols
        harness.deliver(
            HotSymbols(spark, path).start,
            [tick("10:00", symbol=s) for s in [*symbols, None]],
        )
    rows = HotSymbols(spark, path).read().collect()
    assert {row.symbol for row in rows} == {"STEADY", "LATE"}
    assert_hot_symbols(rows, pd.Series(all_symbols).value_counts().to_dict())
    assert (
        SnapshotTable(spark, path, sketches.SYMBOL_COUNTER_SCHEMA).read().count()
        == sketches.HOT_SYMBOL_COUNTERS + 1
    )


def test_similar_symbols(spark, data_dir):
    assert (
        recall(
            to_pandas(estimates.approx_similar_symbols(spark, data_dir)),
            load_returns(data_dir),
        )
        == 1
    )


@pytest.mark.parametrize("sector_strength", [1, 0], ids=["clear sectors", "pure noise"])
def test_similar_symbols_recall_on_larger_market(spark, sector_strength):
    rng = np.random.default_rng(1)
    minutes = rng.choice(500_000, size=150, replace=False)
    sector_returns = sector_strength * rng.normal(size=(40, len(minutes)))
    returns = pd.DataFrame(
        (f"S{stock_id}", minute, value)
        for stock_id in range(400)
        for minute, value in zip(
            minutes, sector_returns[stock_id % 40] + rng.normal(size=len(minutes))
        )
    ).set_axis(["symbol", "minute", "log_return"], axis=1)
    neighbours_df = find_nearest_symbols(spark.createDataFrame(returns))
    assert recall(to_pandas(neighbours_df), returns) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_similar_symbols_at_other_scale_factors(spark, data_root, scale):
    data_dir = str(data_root / scale)
    assert (
        recall(
            to_pandas(estimates.approx_similar_symbols(spark, data_dir)),
            load_returns(data_dir),
        )
        >= 0.9
    )


def test_candidate_pairs_grow_subquadratically_even_with_identical_signatures(spark):
    def count_candidate_pairs(num_symbols: int) -> int:
        signature_expr = f"transform(sequence(1, {SIGNATURE_WORDS}), word -> xxhash64(IF(id % 3 = 0, 0, id), word))"
        signatures_df = spark.range(num_symbols).selectExpr(
            "string(id) AS symbol", f"{signature_expr} AS signature"
        )
        return generate_candidate_pairs(signatures_df, SearchConfig(effort=1)).count()

    assert count_candidate_pairs(4000) < count_candidate_pairs(1000) * 4**1.6
