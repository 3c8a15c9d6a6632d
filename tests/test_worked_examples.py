"""Boundary tests that run queries on small synthetic datasets and compare against hand-computed results."""

import math
from datetime import timedelta

import pytest

from tests.awkward_market import write_market_data
from tests.support import at, bar, tick, values
from tickloom import catalog


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns the selected columns as sorted rows, rounding doubles to six decimals."""

    def run_query(query_name: str, columns: str, bars=(), **tables) -> list:
        result_df = catalog.get_queries()[query_name](
            spark, write_market_data(tmp_path, {"minute_bars": list(bars), **tables})
        )
        dtypes = dict(result_df.dtypes)
        return values(
            result_df,
            *(
                f"round({c}, 6)" if dtypes[c] == "double" else c
                for c in columns.split()
            ),
        )

    return run_query


def minute(offset: int, day: int = 2):
    return at("10:00", day) + timedelta(minutes=offset)


def closes(prices, **fields) -> list[dict]:
    return [
        bar(minute(offset), opened=float(price), **fields)
        for offset, price in enumerate(prices)
    ]


def make_volume_bars(volumes, day: int = 2, **fields) -> list[dict]:
    return [
        bar(minute(offset, day), volume, **fields)
        for offset, volume in enumerate(volumes)
    ]


def make_alternating_bars(ratio: float, symbol: str, bars: int = 21) -> list[dict]:
    """Build bars whose log returns alternate between ln(ratio) and -ln(ratio)."""
    return closes((100 * ratio ** (i % 2) for i in range(bars)), symbol=symbol)


def make_watchlists(*symbol_groups: str) -> list[dict]:
    return [
        {"list_id": n, "ticker": f"{symbol}.NS"}
        for n, symbols in enumerate(symbol_groups)
        for symbol in symbols
    ]


def message(
    offset: int, value: bytes | None = None, partition: int = 0, day: int = 2
) -> dict:
    return {
        "partition_no": partition,
        "offset_no": offset,
        "value": value,
        "received_at": minute(offset, day),
    }


def test_wider_bars_exclude_window_end_and_weight_by_tick_count(answer):
    bars = [
        bar("10:00", 1, 100.0, ticks=1),
        bar("10:04", 2, 104.0, ticks=3),
        bar("10:05", 4, 98.0, ticks=1),
    ]
    result = answer(
        "wider_bars", "width_minutes total_volume avg_price price_change_pct", bars
    )
    assert result == [(5, 3, 103, 4), (5, 4, 98, 0), (15, 7, 102, -2), (60, 7, 102, -2)]


def test_daily_bars_use_previous_close_per_listing_across_missing_days(answer):
    bars = [
        bar("10:00", exchange=None),
        bar(minute(0, 9), 5, 110.0, 90.0, exchange=None),
        bar(minute(0, 5), 7, 50.0),
    ]
    result = answer(
        "daily_bars", "total_volume previous_close gap_pct return_pct", bars
    )
    assert result == [(5, 100, 10, -10), (7, None, None, None), (100, None, None, None)]


def test_gaps_are_forward_filled_with_last_close_but_not_overnight(answer):
    bars = [bar("10:00", 5, 1.0, 2.0), bar("10:03", 6, 3.0), bar(minute(0, 3), 7, 4.0)]
    result = answer("gap_filled_bars", "minutes_stale total_volume open_price", bars)
    assert result == [(0, 5, 1), (0, 6, 3), (0, 7, 4), (1, 0, 2), (2, 0, 2)]


def test_vwap_is_null_without_volume_and_resets_daily(answer):
    ticks = [
        tick("10:00", 9.0, 0),
        tick("10:01", 10.0, 1),
        tick("10:02", 20.0, 3),
        tick(minute(0, 3), 7.0, 2),
    ]
    result = answer(
        "session_vwap", "session_volume minute_vwap session_vwap", silver_ticks=ticks
    )
    assert result == [(0, None, None), (1, 10, 10), (2, 7, 7), (4, 20, 17.5)]


def test_drawdown_breaks_ties_by_earliest_time_and_recovers_at_peak_price(answer):
    bars = closes([100, 100, 80, 80, 100, 80]) + closes([1, 2], exchange=None)
    result = answer(
        "max_drawdown", "exchange peak_at trough_at recovered_at drawdown_pct", bars
    )
    assert result == [
        (None, None, None, None, 0),
        ("NSE", minute(0), minute(2), minute(4), 20),
    ]


def test_ema_smoothing_factors_match_spans(answer):
    result = answer(
        "exponential_trend",
        "trend ema_fast ema_slow",
        closes([1000, 649]) + closes([49, 400], symbol="B"),
    )
    assert result == [
        ("down", 946, 974),
        ("flat", 49, 49),
        ("flat", 1000, 1000),
        ("up", 103, 75),
    ]


def test_z_scores_require_ten_bars_with_nonzero_variance(answer):
    # Ten values with mean 100 and sample standard deviation 2.
    history = [97, 103, 97, 103, *[100] * 6]
    bars = (
        make_volume_bars([*history, 108])
        + make_volume_bars([*history[:9], 900], symbol="B")
        + make_volume_bars([5] * 10 + [900], symbol="C")
    )
    assert answer("zscore_anomalies", "symbol measure history_bars z_score", bars) == [
        ("AAA", "volume", 10, 4)
    ]


def test_moving_average_requires_twenty_bars_and_flags_exactly_two_percent(answer):
    bars = (
        closes([100] * 20 + [98])
        + closes([100] * 19 + [50], symbol="B")
        + closes([100] * 20 + [101.99], symbol="C")
    )
    assert answer(
        "moving_average_deviation", "symbol moving_average deviation_pct", bars
    ) == [("AAA", 100, -2)]


def test_rolling_volatility_starts_at_ten_returns(answer):
    result = answer(
        "rolling_volatility",
        "return_count is_burst usual_volatility volatility",
        make_alternating_bars(math.e, "A", 11),
    )
    assert result == [(10, False, None, round(math.sqrt(10 / 9), 6))]


def test_sudden_moves_are_detected_across_gaps_but_not_overnight(answer):
    bars = [
        bar("10:00"),
        bar("10:07", opened=101.0),
        bar("10:08", opened=102.0),
        bar(minute(0, 3), opened=50.0),
    ]
    assert answer(
        "sudden_price_moves", "minutes_apart missed_in_bar move_pct", bars
    ) == [(7, True, 1)]


def test_time_of_day_spikes_require_ten_bars_in_same_quarter_hour(answer):
    bars = make_volume_bars([0, 20] * 5) + [
        bar(minute(0, 3), 29),
        bar(minute(14, 3), 30),
        bar(minute(15, 3), 900),
    ]
    assert answer(
        "time_of_day_volume_spikes", "total_volume history_bars volume_ratio", bars
    ) == [(30, 10, 3)]


def test_volume_baseline_removes_spikes_until_convergence(answer):
    # The mean drops from 18 to 2 to 1. In the second iteration, 6 is exactly on the 3x threshold.
    bars = make_volume_bars([1, 1, 1, 1, 6, 98])
    result = answer(
        "spike_free_volume_baseline",
        "kept_bars removed_bars rounds raw_avg_volume clean_avg_volume",
        bars,
    )
    assert result == [(4, 2, 2, 18, 1)]


def test_anomalies_exactly_five_minutes_apart_share_an_episode(answer):
    bars = [
        bar("10:00", closed=101.0),
        bar("10:05", closed=97.0, exchange=None),
        bar("10:11", 300),
    ]
    result = answer(
        "anomaly_episodes",
        "episode_start episode_end price_anomalies volume_anomalies peak_move_pct",
        bars,
    )
    assert result == [
        (minute(0), minute(6), 2, 0, 3),
        (minute(11), minute(12), 0, 1, 0),
    ]


def test_price_and_volume_thresholds_are_inclusive(answer):
    bars = [bar("10:00", 10), bar("10:01", 30, closed=99.0)]
    columns = "price_threshold volume_threshold price_only volume_only price_and_volume flagged_share"
    result = {
        row[:2]: row[2:] for row in answer("anomaly_threshold_sweep", columns, bars)
    }
    assert [result[1, 3], result[1, 5], result[2, 3]] == [
        (0, 0, 1, 0.5),
        (1, 0, 0, 0.5),
        (0, 1, 0, 0.5),
    ]
    assert len(result) == 16 and result[2, 5] == (0, 0, 0, 0)


def test_forward_returns_use_last_bar_within_each_horizon(answer):
    bars = [
        bar("10:00", 1, 50.0, 100.0),
        bar("10:05", 1, 110.0),
        bar("10:15", 1, 80.0),
        bar("10:16", 1, 1.0),
    ]
    assert answer(
        "anomaly_forward_returns", "return_1_pct return_5_pct return_15_pct", bars
    ) == [(None, 10, -20)]


def test_tick_context_window_includes_start_and_excludes_end(answer):
    context_ticks = [
        tick(time, 5.0, exchange="BSE")
        for time in ("09:57:59.999", "09:58", "10:01", "10:03")
    ]
    ticks = [tick("10:00", 100.0), tick("10:00:59", 101.0), *context_ticks]
    result = answer("anomaly_tick_context", "phase price", silver_ticks=ticks)
    assert result == [("after", 5), ("before", 5), ("during", 100), ("during", 101)]


def test_digest_deduplicates_watchlist_entries_and_breaks_ties_by_symbol(answer):
    bars = [
        bar("10:00", closed=102.0, symbol="B"),
        bar("10:01", closed=102.0, symbol="A"),
        bar("10:00", symbol="C"),
    ]
    columns = "list_id anomaly_count top_symbol first_anomaly"
    assert answer(
        "watchlist_alert_digest", columns, bars, watchlists=make_watchlists("BBA", "C")
    ) == [(0, 2, "A", minute(0))]


def test_top_movers_are_limited_to_ten_despite_ties(answer):
    bars = [bar("10:00", closed=101.0, symbol=s) for s in "ABCDEFGHIJK"] + [
        bar("10:00", symbol="Z", ticks=9)
    ]
    result = answer("daily_top_movers", "board rank_no symbol", bars)
    assert "".join(symbol for *_, symbol in result) == "ABCDEFGHIJ" + "ZABCDEFGHI"


@pytest.mark.parametrize(
    ("query", "order"),
    [("top_volume_bars", "ZYABCDEFGH"), ("top_price_moves", "YABCDEFGHI")],
)
def test_top_bars_break_ties_by_time_and_then_symbol(answer, query, order):
    bars = [bar("10:01", symbol=s) for s in "KJIHGFEDCBA"]
    bars += [bar("10:00", symbol="Y"), bar("10:09", 900, closed=1.0, symbol="Z")]
    assert answer(query, "row_no symbol", bars) == list(enumerate(order, 1))


def test_three_anomalies_are_market_wide_among_twelve_bars_but_not_thirteen(answer):
    bars = [
        bar(
            minute(n),
            closed=99.0 if stock < 3 else 100.0,
            symbol=str(stock),
            exchange=None,
        )
        for n in (0, 1)
        for stock in range(12 + n)
    ]
    result = answer(
        "market_breadth", "unchanged advance_decline_line is_market_wide", bars
    )
    assert result == [(9, -3, True), (10, -6, False)]


def test_volume_profile_computes_exact_medians(answer):
    bars = make_volume_bars([1, 2, 3, 24]) + [
        bar("10:15", 10),
        bar("10:00", 0, symbol="IDLE"),
    ]
    result = answer(
        "intraday_volume_profile", "symbol slot median_bar_volume volume_share", bars
    )
    assert result == [
        ("AAA", 40, 2.5, 0.75),
        ("AAA", 41, 10, 0.25),
        ("IDLE", 40, 0, None),
    ]


def test_cross_exchange_asof_join_includes_price_exactly_sixty_seconds_old(answer):
    ticks = [tick("10:00", 100.0), tick("10:00:30", 1.0, exchange=None)]
    ticks += [
        tick("10:01", 100.5, exchange="BSE"),
        tick("10:01:00.000001", 200.0, exchange="BSE"),
    ]
    result = answer(
        "cross_exchange_price_gaps",
        "bse_ticks matched_ticks wide_gaps max_gap_pct",
        silver_ticks=ticks,
    )
    assert result == [(2, 1, 1, 0.5)]


def test_beta_is_measured_against_the_other_symbols(answer):
    bars = (
        make_alternating_bars(2, "A")
        + make_alternating_bars(4, "B")
        + make_alternating_bars(1, "C")
    )
    result = answer("market_beta", "symbol return_count beta correlation", bars)
    assert result == [("A", 20, 1, 1), ("B", 20, 4, 1), ("C", 20, 0, None)]


def test_correlations_require_shared_watchlist_and_twenty_overlapping_returns(answer):
    bars = (
        make_alternating_bars(2, "A")
        + make_alternating_bars(0.5, "B")
        + make_alternating_bars(1, "C")
        + make_alternating_bars(2, "D", bars=20)
    )
    columns = "symbol_a symbol_b shared_lists correlation"
    result = answer(
        "watchlist_correlations",
        columns,
        bars,
        watchlists=make_watchlists("ABB", "BA", "ACD"),
    )
    assert result == [("A", "B", 2, -1), ("A", "C", 1, None)]


def test_comovement_groups_are_connected_components(answer):
    bars = (
        make_alternating_bars(2, "A")
        + make_alternating_bars(3, "B")
        + make_alternating_bars(4, "C")
        + make_alternating_bars(0.5, "D")
    )
    result = answer(
        "comovement_groups",
        "symbol group_symbol group_size links",
        bars,
        watchlists=make_watchlists("AC", "CBD"),
    )
    assert result == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 1),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
    ]


def test_leader_rank_counts_followers_lagging_two_minutes_but_not_three(answer):
    bars = [
        bar(time, closed=102.0, symbol=s)
        for time, s in (("10:00", "A"), ("10:02", "B"), ("10:05", "A"))
    ]
    # The scores converge to the solution of B = 0.075 + 0.425 A and A = 1 - B.
    result = answer(
        "anomaly_leader_rank",
        "symbol followers score",
        bars,
        watchlists=make_watchlists("AB"),
    )
    assert result == [("A", 1, round(37 / 57, 6)), ("B", 0, round(20 / 57, 6))]


def test_market_kpis_count_combined_price_and_volume_anomaly_once(answer):
    bars = [
        bar("10:00", 1),
        bar("10:01", 3, closed=101.0),
        bar("10:00", 5, symbol="aaa"),
        bar("10:00", 0, symbol=""),
    ]
    assert answer(
        "market_kpis", "stocks_tracked bar_count anomaly_count total_volume", bars
    ) == [(3, 4, 1, 9)]


def test_duplicates_are_attributed_to_their_source_feed(answer):
    ticks = [tick("10:00", -1.0), tick("10:00", 1.0, 7), tick("10:00", source=None)]
    columns = "source invalid_rows duplicate_rows kept_volume kept_share"
    assert answer("feed_quality_daily", columns, bronze_ticks=ticks) == [
        (None, 0, 1, 0, 0),
        ("test", 1, 0, 7, 0.5),
    ]


def test_exact_duplicates_are_not_conflicts(answer):
    ticks = [
        tick("10:00", 2.0, 1),
        tick("10:00", 2.0, 1),
        tick("10:00", 1.0, 4, exchange=None),
        *[tick("10:01")] * 2,
    ]
    columns = "copies versions exchanges dropped_volume kept_price min_price"
    assert answer("duplicate_tick_conflicts", columns, bronze_ticks=ticks) == [
        (3, 2, 2, 5, 2, 1)
    ]


def test_lag_equal_to_allowed_lateness_counts_as_late(answer):
    ticks = [tick("10:05"), tick("08:00", ingested_at=at("10:05"))]
    ticks += [tick("10:00", ingested_at=at("10:06")), tick("10:06")]
    result = answer(
        "lateness_allowance_curve", "allowance_minutes late_share", bronze_ticks=ticks
    )
    assert result == [(1, 0.25), (2, 0.25), (5, 0.25), (10, 0), (30, 0), (60, 0)]


def test_offset_audit_reports_gaps_and_redeliveries(answer):
    messages = [*map(message, (3, 3, 5, 9)), message(0, partition=1)]
    columns = (
        "partition_no messages redelivered gaps missing_offsets longest_gap load_share"
    )
    result = answer("topic_offset_audit", columns, tick_messages=messages)
    assert result == [(0, 3, 1, 2, 4, 3, 0.75), (1, 1, 0, 0, 0, 0, 0.25)]


def test_price_outliers_require_five_ticks_and_five_percent_deviation(answer):
    prices = {"AAA": (100, 100, 105, 100, 95.01), "FEW": (100, 100, 900, 100)}
    ticks = [
        tick(minute(n), float(price), symbol=s)
        for s in prices
        for n, price in enumerate(prices[s])
    ]
    assert answer(
        "bad_price_ticks", "price median_price deviation_pct", silver_ticks=ticks
    ) == [(105, 100, 5)]


def test_reconciliation_uses_latest_fetched_quote(answer):
    fetches = [
        (0, 1, 50.0),
        (0, 2, 100.0),
        (1, 2, 100.0),
        (1, 3, math.nan),
        (2, 3, 100.0),
        (3, 4, 100.0),
    ]
    quotes = [
        {"ticker": "AAA.NS", "bar_time": minute(n), "fetched_at": minute(f), "close": c}
        for n, f, c in fetches
    ]
    ticks = [tick("10:00", 100.5), tick("10:01", 100.0), tick("10:02", 100.49)]
    result = answer(
        "vendor_quote_reconciliation",
        "status difference_pct",
        silver_ticks=ticks,
        vendor_quotes=quotes,
    )
    assert result == [("mismatch", 0.5), ("no_quote", None), ("no_ticks", None)]


def test_completeness_counts_only_market_minutes(answer):
    bars = [bar(minute(n)) for n in (0, 1, 30, 31)] + [
        bar(minute(0, 3)),
        bar("10:00", symbol="B"),
    ]
    result = answer(
        "bar_completeness_daily",
        "symbol bar_count missing_minutes longest_gap coverage",
        bars,
    )
    assert result == [
        ("AAA", 1, 0, 0, 1),
        ("AAA", 4, 0, 0, 1),
        ("B", 0, 1, 1, 0),
        ("B", 1, 3, 3, 0.25),
    ]


def test_frozen_price_run_requires_ten_bars(answer):
    assert answer(
        "frozen_price_runs", "bar_count price", closes([1] * 9 + [2] * 10)
    ) == [(10, 2)]


def test_isolated_price_move_has_jump_share_of_one(answer):
    result = answer(
        "realized_volatility_daily",
        "return_count volatility jump_share",
        closes([1, 1, math.e, math.e]),
    )
    assert result == [(3, 1, 1)]


def test_large_tick_skips_volume_bar_numbers(answer):
    ticks = [tick(minute(n), volume=volume) for n, volume in enumerate((1, 1, 48, 50))]
    assert answer("volume_clock_bars", "bar_no total_volume", silver_ticks=ticks) == [
        (1, 2),
        (2, 48),
        (26, 50),
    ]


def test_volume_percentiles_preserve_int64_precision(answer):
    ticks = [
        tick("10:00", volume=2**53 + 1),
        tick("10:00", volume=2**63 - 1, symbol="B"),
    ]
    assert answer("approx_volume_percentiles", "p50 p99", silver_ticks=ticks) == [
        (2**53 + 1,) * 2,
        (2**63 - 1,) * 2,
    ]


def test_schema_drift_counts_each_valid_json_object_once(answer):
    payloads = [
        b'{"price": 1, "price": NaN}',
        b'{"pric\\u0065": -12, "x": "1"}',
        b'{"price": 1} junk',
        b"[]",
        None,
    ]
    messages = [message(n, payload) for n, payload in enumerate(payloads)] * 2 + [
        message(9, b'{"price": 1e0}', day=3)
    ]
    result = answer(
        "message_schema_drift",
        "field_name json_type is_declared first_seen share",
        tick_messages=messages,
    )
    assert [row for row in result if row[1] != "missing"] == [
        ("price", "float", True, minute(0), 0.5),
        ("price", "float", True, minute(0), 1),
        ("price", "integer", True, minute(1), 0.5),
        ("x", "string", False, minute(1), 0.5),
    ]
    assert len(result) == 4 + 2 * 6
