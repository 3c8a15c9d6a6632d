"""Test quote-to-tick conversion, cleaning, bar aggregation and anomaly detection on handwritten rows."""

import math
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, at, bar, make_dataframe, tick, values
from tickloom.operators.anomalies import detect_anomalies, flagged, score_batch
from tickloom.operators.bars import build_gold_bars
from tickloom.operators.baselines import aggregate_volume_totals
from tickloom.operators.cleaning import (
    clean_ticks,
    deduplicate_by_arrival,
    get_rejected_ticks,
    valid_ticks,
)
from tickloom.operators.quotes import (
    get_latest_quotes,
    quotes_to_ticks,
    get_rejected_quotes,
)
from tickloom.operators.reports import symbol_summary
from tickloom.operators.views import compute_anomaly_breakdown
from tickloom.schemas import BAR_SCHEMA, LANDED_TICK_SCHEMA, QUOTE_SCHEMA
from tickloom.settings import Settings


@pytest.fixture(scope="module")
def bronze(spark):
    ticks = [
        tick("10:00:05", 100.0, 10, event_id="open"),
        tick("10:00:55", 102.0, 30, event_id="close"),
        tick("10:00:20", 99.0, 0, event_id="no volume"),
        tick("10:00:40", 103.0, 20, event_id=""),
        tick("10:00:05", 500.0, 99, event_id="correction"),
        tick("10:00:20", 101.0, 5, event_id="other venue", exchange="BSE"),
        tick("10:00:10", event_id=None),
        tick(None, None, None, symbol=None, event_id="all wrong"),
        tick("10:01:00", 0.0, event_id="free"),
        tick("10:00:14", volume=-1, event_id="negative"),
        tick("10:01:00", 102.0, 200, event_id="next minute"),
        tick("10:00:30", 50.0, 7, event_id="no venue", symbol="BBB", exchange=None),
        tick("10:00:31", math.nan, event_id="nan", symbol="BBB"),
        tick("10:00:32", math.inf, event_id="infinite", symbol="BBB"),
    ]
    return make_dataframe(spark, reversed(ticks), LANDED_TICK_SCHEMA)


def test_cleaning_keeps_first_valid_arrival(bronze):
    assert values(clean_ticks(bronze), "event_id") == [
        "",
        "close",
        "next minute",
        "no venue",
        "no volume",
        "open",
    ]


def test_deduplication_key_with_exchange_keeps_both_venues(bronze):
    event_ids = values(
        deduplicate_by_arrival(
            valid_ticks(bronze), keys=["symbol", "exchange", "event_time"]
        ),
        "event_id",
    )
    assert "other venue" in event_ids and "correction" not in event_ids


def test_rejected_ticks_list_all_rejection_reasons(bronze):
    assert dict(values(get_rejected_ticks(bronze), "event_id", "reasons")) == {
        None: "missing_event_id",
        "all wrong": "missing_symbol,missing_event_time,bad_price,bad_volume",
        "free": "bad_price",
        "nan": "bad_price",
        "infinite": "bad_price",
        "negative": "bad_volume",
    }


def test_finite_price_validation_can_be_disabled(bronze):
    silver = clean_ticks(bronze, Settings(finite_prices=False))
    assert {"nan", "infinite"} < set(values(silver, "event_id"))
    assert build_gold_bars(silver).filter("isnan(price_change_pct)").count() == 1


def test_bars_use_event_time_not_row_order(bronze):
    assert values(build_gold_bars(clean_ticks(bronze)), *BAR_SCHEMA.names) == [
        ("AAA", "NSE", at("10:00"), at("10:01"), 100, 103, 99, 102, 101, 2, 2, 60, 4),
        ("AAA", "NSE", at("10:01"), at("10:02"), 102, 102, 102, 102, 102, 0, 0, 200, 1),
        ("BBB", None, at("10:00"), at("10:01"), 50, 50, 50, 50, 50, 0, 0, 7, 1),
    ]


TICK_STRATEGY = st.builds(
    tick,
    time=st.integers(-90, 90).map(
        lambda second: at("00:00") + timedelta(seconds=second)
    ),
    price=st.none() | st.sampled_from([math.nan, math.inf, 0.0]) | st.floats(0.01, 1e6),
    volume=st.integers(-1, 2**40),
    symbol=st.sampled_from(["A", "a", "", None]),
    exchange=st.sampled_from(["NSE", None]),
)


@given(st.lists(TICK_STRATEGY, min_size=10, max_size=80))
def test_cleaning_is_idempotent_and_bars_preserve_tick_count_and_volume(spark, ticks):
    bronze = make_dataframe(spark, ticks, LANDED_TICK_SCHEMA)
    silver = clean_ticks(bronze)
    assert_same_rows(
        clean_ticks(
            bronze.union(make_dataframe(spark, reversed(ticks), LANDED_TICK_SCHEMA))
        ),
        silver,
    )
    bars = build_gold_bars(silver).collect()
    volumes = values(silver, "volume")
    assert sum(row.tick_count for row in bars) == len(volumes)
    assert sum(row.total_volume for row in bars) == sum(volumes)
    for row in bars:
        assert all(
            row.low_price <= price <= row.high_price
            for price in (row.open_price, row.close_price)
        )


def test_bar_width_is_configurable(bronze):
    hourly_bars = build_gold_bars(clean_ticks(bronze), timedelta(hours=1)).filter(
        "symbol = 'AAA'"
    )
    assert values(hourly_bars, "window_end", "avg_price", "tick_count") == [
        (at("11:00"), 101.2, 5)
    ]


def test_avg_price_rounds_half_up_despite_floating_point_error(spark):
    ticks = [
        tick(f"10:00:0{second}", (cents + 5 * (second == 0)) / 100, symbol=str(cents))
        for cents in range(10_000, 11_000, 5)
        for second in range(8)
    ]
    for cents, mean in values(
        build_gold_bars(make_dataframe(spark, ticks, LANDED_TICK_SCHEMA)),
        "int(symbol)",
        "avg_price",
    ):
        assert mean == (cents * 100 + 63) / 10_000


def test_summary_price_is_unweighted_mean_of_bar_means(bronze):
    assert tuple(symbol_summary(build_gold_bars(clean_ticks(bronze))).first()) == (
        "AAA",
        101.5,
        99,
        103,
        260,
        2,
    )


# symbol -> (historical volumes, latest close, latest volume, expected (baseline, ratio, anomaly type) or None).
THRESHOLD_CASES = {
    "quiet": ([100, 100], 100.5, 100, None),
    "rise": ([100], 101.0, 100, (100, 1, "PRICE")),
    "fall": ([100], 99.0, 100, (100, 1, "PRICE")),
    "percent rounds up": ([100], 100.99996, 100, (100, 1, "PRICE")),
    "spike": ([150, 50], 100.0, 300, (100, 3, "VOLUME")),
    "spike over a third": ([0, 0, 100], 100.0, 100, (33.33, 3, "VOLUME")),
    "ratio is not rounded": ([1000], 100.0, 2999, None),
    "both": ([100], 98.0, 400, (100, 4, "PRICE_AND_VOLUME")),
    "no history": ([], 105.0, 9999, (None, 0, "PRICE")),
    "zero baseline": ([0, 0], 100.0, 9999, None),
}


def test_anomaly_thresholds(spark):
    history, latest = [], []
    for symbol, (volumes, close_price, volume, _) in THRESHOLD_CASES.items():
        history += [
            bar(f"10:0{minute}", prior_volume, symbol=symbol)
            for minute, prior_volume in enumerate(volumes)
        ]
        latest.append(bar("10:05", volume, closed=close_price, symbol=symbol))
    anomalies = detect_anomalies(make_dataframe(spark, history + latest, BAR_SCHEMA))

    assert values(
        anomalies, "symbol", "avg_volume", "volume_ratio", "anomaly_type"
    ) == sorted(
        (symbol, *expected)
        for symbol, (*_, expected) in THRESHOLD_CASES.items()
        if expected
    )
    assert tuple(compute_anomaly_breakdown(anomalies).first()) == (7, 5, 3, 1)
    totals = aggregate_volume_totals(make_dataframe(spark, history, BAR_SCHEMA))
    assert_same_rows(
        flagged(score_batch(make_dataframe(spark, latest, BAR_SCHEMA), totals)),
        anomalies,
    )


def test_volume_baseline_excludes_bars_from_same_minute(spark):
    bars = make_dataframe(
        spark,
        [bar("10:00", 100), bar("10:01", 300), bar("10:01", 300, exchange="BSE")],
        BAR_SCHEMA,
    )
    assert values(detect_anomalies(bars), "exchange", "avg_volume") == [
        ("BSE", 100),
        ("NSE", 100),
    ]


def test_invalid_latest_quote_skips_only_its_ticker(spark):
    quotes = [
        ("AAA.NS", at("10:00"), 100.0, 10.0, at("10:09")),
        ("AAA.NS", at("10:01"), 101.0, 15.0, at("10:01")),
        ("AAA.NS", at("10:01"), 101.5, 20.9, at("10:02")),
        ("BBB.NS", at("10:00"), 49.0, 3.0, at("10:01")),
        ("BBB.NS", at("10:01"), 50.0, math.nan, at("10:02")),
        ("CCC.NS", at("10:01"), None, 1.0, at("10:02")),
        ("XNS.NS.ns", at("10:00"), 7.0, -1.9, at("10:01")),
    ]
    latest = get_latest_quotes(
        make_dataframe(
            spark,
            (dict(zip(QUOTE_SCHEMA.names, quote)) for quote in quotes),
            QUOTE_SCHEMA,
        )
    )
    assert values(quotes_to_ticks(latest), "symbol", "price", "volume") == [
        ("AAA", 101.5, 20),
        ("XNS.ns", 7, -1),
    ]
    assert values(get_rejected_quotes(latest), "ticker", "reason") == [
        ("BBB.NS", "volume_out_of_range"),
        ("CCC.NS", "no_close"),
    ]


@pytest.mark.parametrize(
    "nonsense",
    [{"bar_width": timedelta(0)}, {"lateness": timedelta(-1)}, {"volume_threshold": 0}],
)
def test_settings_reject_invalid_values(nonsense):
    with pytest.raises(ValueError):
        Settings(**nonsense)
