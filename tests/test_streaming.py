"""Tests for late data, restarts and replays in streaming jobs. Each ``deliver`` call restarts the job."""

import re
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

import pytest

from tests.awkward_market import (
    BLOCK_BOUNDARY,
    MINUTE,
    generate_edge_case_market,
    write_market_data,
)
from tests.support import (
    FileStreamHarness,
    assert_same_rows,
    at,
    bar,
    connect_duckdb,
    make_dataframe,
    tick,
    values,
)
from tickloom import catalog
from tickloom.operators.price_checks import find_quote_mismatches
from tickloom.plans import live, maintenance, medallion
from tickloom.schemas import (
    ANOMALY_SCHEMA,
    BAR_SCHEMA,
    LANDED_TICK_SCHEMA,
    QUOTE_SCHEMA,
    TICK_SCHEMA,
)
from tickloom.sources.sinks import AppendTable
from tickloom.sources.tables import load, load_stream, read_table_or_empty
from tickloom.streaming import monitors, stages, upserts, windows
from tickloom.streaming.handover import BatchToStreamCutover
from tickloom.streaming.history import VolumeHistory
from tickloom.streaming.medallion import LAYER_SCHEMAS, MedallionPipeline
from tickloom.streaming.runner import Runner
from tickloom.streaming.stages import start_anomalies, start_bars, start_silver

MARKET = generate_edge_case_market()


def split_into_batches(
    table: str, time_col: str, *minute_offsets: float
) -> list[list[dict]]:
    """Split an edge-case market table into batches at the given minute offsets from ``BLOCK_BOUNDARY``."""
    boundaries = [
        BLOCK_BOUNDARY + offset * MINUTE for offset in (-1e6, *minute_offsets, 1e6)
    ]
    return [
        [row for row in MARKET[table] if start <= row[time_col] < end]
        for start, end in pairwise(boundaries)
    ]


def test_silver_deduplicates_across_restarts_and_drops_late_ticks(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    path = str(tmp_path / "silver")
    start = partial(start_silver, path=path)
    source.deliver(
        start,
        [
            tick("10:11", 1),
            tick("10:00", 2),
            tick("10:11", 3),
            tick(at("10:00", 30), -1),
        ],
    )
    source.forget_commits(0)
    source.run(start)
    source.deliver(
        start,
        [
            tick("10:11", 4, arrival_no=0),
            tick("10:01:00", 5),
            tick("10:01:00.000001", 6),
            tick("10:12", 7),
        ],
    )
    assert values(read_table_or_empty(spark, path, TICK_SCHEMA), "price") == [
        1,
        2,
        6,
        7,
    ]


def test_silver_evicts_keys_older_than_allowed_lateness(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    source.deliver(
        partial(start_silver, path=f"{tmp_path}/silver"),
        [tick(f"10:{minute:02}") for minute in range(60)],
    )
    recent_keys = spark.read.parquet(f"{source.checkpoint}/recent_keys/version=0")
    assert values(recent_keys, *recent_keys.columns) == [
        ("AAA", at(f"10:{minute}")) for minute in range(49, 60)
    ]


def test_silver_computes_cutoff_without_rescanning_output(spark, tmp_path, monkeypatch):
    scanned_files, original = [], stages.cutoff_after
    monkeypatch.setattr(
        stages,
        "cutoff_after",
        lambda *args: scanned_files.extend(args[0].inputFiles()) or original(*args),
    )
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    path = f"{tmp_path}/silver"
    query = start_silver(
        source.stream(), Runner(str(source.checkpoint), every=timedelta(0)), path
    )
    input_table = AppendTable(spark, str(source.path), LANDED_TICK_SCHEMA)
    try:
        # The second tick is older than the first and must not move the cutoff back for the third.
        for price, time in enumerate(("10:30", "10:21", "10:15", "10:20:01"), 1):
            input_table.append(
                make_dataframe(spark, [tick(time, price)], LANDED_TICK_SCHEMA)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        values(read_table_or_empty(spark, path, TICK_SCHEMA), "price") == [1, 2, 4]
        and not scanned_files
    )


def test_silver_recovers_from_failure_between_output_and_state_writes(
    spark, tmp_path, monkeypatch
):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    start = partial(start_silver, path=f"{tmp_path}/silver")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(monitors.SnapshotTable, "publish", lambda *_: 1 / 0)
        source.deliver(start, [tick("10:00", 1)])
    source.deliver(start, [tick("10:00", 2), tick("10:01", 3)])
    assert values(
        read_table_or_empty(spark, f"{tmp_path}/silver", TICK_SCHEMA), "price"
    ) == [1, 3]


@pytest.fixture(scope="module")
def epoch_dir(tmp_path_factory):
    starts = [
        datetime(1969, 7, 20, 20, 17, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    ticks = [
        tick(start + timedelta(seconds=n), 110.0 + n)
        for start in starts
        for n in range(5)
    ] + [tick("10:00")]
    quotes = [
        {"ticker": "AAA.NS", "bar_time": start, "close": 100.0, "fetched_at": start}
        for start in starts
    ]
    tables = {"bronze_ticks": ticks, "silver_ticks": ticks, "vendor_quotes": quotes}
    return write_market_data(tmp_path_factory.mktemp("epoch"), tables)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (medallion.clean_silver_stream, 11),
        (medallion.gold_bars_stream, 2),
        (live.stream_live_bars_upsert, 3),
        (live.stream_sliding_activity, 10),
        (live.stream_trading_bursts, 2),
        (live.stream_tick_quote_check, 2),
    ],
)
def test_backlog_retains_ticks_at_or_before_unix_epoch(spark, epoch_dir, query, rows):
    expected = (
        connect_duckdb(epoch_dir)
        .sql(catalog.get_sql_definition(query))
        .to_arrow_table()
    )
    assert expected.num_rows == rows
    assert_same_rows(query(spark, epoch_dir), expected)


def test_bars_retain_open_windows_and_emit_each_once(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, TICK_SCHEMA)
    path = str(tmp_path / "bars")
    start = partial(start_bars, path=path)

    def read_bars():
        return values(
            read_table_or_empty(spark, path, BAR_SCHEMA),
            "window_start",
            "open_price",
            "close_price",
        )

    source.deliver(start, [tick("10:00:40", 2), tick("10:10:59.999", 3)])
    assert read_bars() == []
    source.deliver(start, [tick("10:00:05", 1), tick("10:11:00", 4)])
    assert read_bars() == [(at("10:00"), 1, 2)]
    source.deliver(
        start, [tick("10:00:55", 5), tick("10:01:00", 6), tick("10:21:00", 7)]
    )
    assert read_bars() == [
        (at("10:00"), 1, 2),
        (at("10:01"), 6, 6),
        (at("10:10"), 3, 3),
    ]


def test_anomalies_use_only_history_before_current_batch(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)
    path = str(tmp_path / "anomalies")
    reports = {}
    start = partial(
        start_anomalies,
        path=path,
        history_paths=[str(source.path)],
        report=reports.__setitem__,
    )
    source.deliver(start, [bar("10:00", 100), bar("10:01", 100), bar("10:02", 400)])
    source.deliver(start, [])
    source.deliver(
        start,
        [
            bar("10:03", 600),
            bar("10:04", 600),
            bar("10:04", 9, closed=102.0, symbol="NEW"),
        ],
    )
    source.forget_commits(2)
    source.run(start)
    assert reports == {0: 0, 2: 3}
    assert values(
        read_table_or_empty(spark, path, ANOMALY_SCHEMA), "anomaly_type", "avg_volume"
    ) == [
        ("PRICE", None),
        ("VOLUME", 200),
        ("VOLUME", 200),
    ]


def get_totals_before(spark, history: VolumeHistory, batch: list[dict]) -> list:
    cutoff = int(min(row["window_start"] for row in batch).timestamp() * 1e6)
    volumes = history.advance(make_dataframe(spark, batch, BAR_SCHEMA), cutoff)
    history.state.replace(volumes.state)
    return values(volumes.totals, "bar_count", "volume_sum")


def test_volume_history_matches_full_recompute_with_out_of_order_bars(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)
    stored_volumes = []
    for run_days in ([10, 12, 14], [16, 5, 18, 11, 20]):
        history = VolumeHistory(spark, [str(source.path)], str(tmp_path / "rollup"))
        for day in run_days:
            source.land(batch := [bar(at("10:00", day), day)])
            stored_volumes.append(day)
            prior_volumes = [volume for volume in stored_volumes if volume < day]
            assert get_totals_before(spark, history, batch) == [
                (len(prior_volumes), sum(prior_volumes))
            ] * bool(prior_volumes)


def test_volume_history_rescans_tables_only_after_backfill(spark, tmp_path):
    source, backfill, new_backfill = (
        FileStreamHarness(spark, tmp_path / name, BAR_SCHEMA)
        for name in ("streamed", "side", "added")
    )
    batches = [[bar(f"10:0{minute}", 100)] for minute in range(5)]
    for batch in batches:
        source.land(batch)
    paths = [str(source.path), str(backfill.path)]
    state_path = str(tmp_path / "rollup")
    history = VolumeHistory(spark, paths, state_path)
    assert [get_totals_before(spark, history, batch) for batch in batches[:2]] == [
        [],
        [(1, 100)],
    ]
    backfill.land([bar("09:00", 10_000)])
    assert get_totals_before(spark, history, batches[2]) == [(3, 10_200)]

    new_backfill.land([bar("08:00", 1)])
    history = VolumeHistory(spark, [*paths, str(new_backfill.path)], state_path)
    assert get_totals_before(spark, history, batches[3]) == [(5, 10_301)]
    source.path.rename(tmp_path / "out of reach")
    assert get_totals_before(spark, history, batches[4]) == [(6, 10_401)]


def test_single_correction_does_not_rewrite_entire_hour(spark, tmp_path):
    table = upserts.CorrectedTicks(spark, str(tmp_path))
    table.apply(
        make_dataframe(
            spark,
            [tick(f"10:{minute:02}", 1) for minute in range(60)],
            LANDED_TICK_SCHEMA,
        )
    )
    table.apply(make_dataframe(spark, [tick("10:30", 2)], LANDED_TICK_SCHEMA))
    assert spark.read.parquet(str(tmp_path)).count() == 61
    assert values(table.read(), "price") == [1] * 59 + [2]


@pytest.mark.parametrize("job", [upserts.PriceBoard, windows.TradingBursts])
def test_existing_table_rejects_new_checkpoint(spark, tmp_path, job):
    start = job(spark, str(tmp_path / "out")).start
    FileStreamHarness(spark, tmp_path / "first", TICK_SCHEMA).deliver(
        start, [tick("10:00")]
    )
    with pytest.raises(ValueError, match="checkpoint"):
        FileStreamHarness(spark, tmp_path / "second", TICK_SCHEMA).deliver(
            start, [tick("10:01")]
        )


def test_manual_correction_between_batches_loses_no_updates(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    table = upserts.CorrectedTicks(spark, str(tmp_path / "out"))
    source.deliver(table.start, [tick("10:00", 1)])
    table.apply(make_dataframe(spark, [tick("10:00", 2)], LANDED_TICK_SCHEMA))
    source.forget_commits(0)
    source.deliver(table.start, [tick("10:01", 3)])
    assert values(table.read(), "price") == [2, 3]


def test_polling_pipeline_populates_all_layers_and_rerun_is_idempotent(
    spark, tmp_path, awkward_dir
):
    messages = load_stream(spark, awkward_dir, "tick_messages")
    pipeline = MedallionPipeline(
        spark, str(tmp_path), every=timedelta(milliseconds=100)
    )
    queries = pipeline.start(messages)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    counts = [pipeline.read(layer).count() for layer in LAYER_SCHEMAS]
    assert counts[0] == len(MARKET["tick_messages"]) and all(counts)

    MedallionPipeline(spark, str(tmp_path), every=None).start(messages)
    assert [pipeline.read(layer).count() for layer in LAYER_SCHEMAS] == counts


def test_cutover_does_not_split_bars_and_is_idempotent(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    post_cutover = {"ingested_at": at("10:21")}
    source.land([tick("09:00", 1), tick("10:10:10", 2), tick("10:20", 3)])
    source.land(
        [
            tick("10:10", 4, **post_cutover),
            tick("10:10:10", 5, **post_cutover),
            tick("10:10:20", 6, **post_cutover),
        ]
    )
    cutover = BatchToStreamCutover(
        spark,
        str(source.path),
        str(tmp_path),
        int(at("10:20").timestamp() * 1e6),
        every=None,
    )
    for batch in ([], [tick("10:30", 7)], []):
        source.land(batch)
        cutover.start()
    assert values(spark.read.parquet(f"{tmp_path}/silver"), "price") == [1, 2, 3, 6, 7]
    bars = spark.read.parquet(f"{tmp_path}/bars")
    assert values(
        bars, "tick_count", "backfilled_ticks", "open_price", "close_price"
    ) == [(1, 1, 1, 1), (2, 1, 2, 6)]


SILVER_BATCHES = split_into_batches("silver_ticks", "event_time", -20.5, 7.25)
BAR_BATCHES = split_into_batches("minute_bars", "window_start", -28 * 1440 + 3, -7)
OUT_OF_ORDER_SILVER_BATCHES = [
    MARKET["silver_ticks"][::2],
    MARKET["silver_ticks"][1::2],
]


@pytest.mark.parametrize(
    ("job", "schema", "deliveries", "definition"),
    [
        (
            upserts.PriceBoard,
            TICK_SCHEMA,
            OUT_OF_ORDER_SILVER_BATCHES,
            live.STREAM_LATEST_PRICE_BOARD_SQL,
        ),
        (
            upserts.LiveBars,
            TICK_SCHEMA,
            SILVER_BATCHES,
            live.STREAM_LIVE_BARS_UPSERT_SQL,
        ),
        (
            windows.SlidingActivity,
            TICK_SCHEMA,
            SILVER_BATCHES,
            live.STREAM_SLIDING_ACTIVITY_SQL,
        ),
        (
            windows.TradingBursts,
            TICK_SCHEMA,
            SILVER_BATCHES,
            live.STREAM_TRADING_BURSTS_SQL,
        ),
        (
            monitors.SilenceMonitor,
            TICK_SCHEMA,
            SILVER_BATCHES,
            live.STREAM_FEED_SILENCE_ALERTS_SQL,
        ),
        (
            monitors.AnomalyNotifier,
            BAR_SCHEMA,
            BAR_BATCHES,
            live.STREAM_ALERT_COOLDOWN_SQL,
        ),
    ],
    ids=[
        "price board",
        "live bars",
        "sliding activity",
        "bursts",
        "silences",
        "notifications",
    ],
)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, tmp_path, awkward_dir, job, schema, deliveries, definition
):
    source = FileStreamHarness(spark, tmp_path, schema)
    path = str(tmp_path / "out")
    source.deliver(job(spark, path).start, deliveries[0])
    # Replay the micro-batch that wrote output. Closed windows are emitted one micro-batch after their input.
    source.forget_commits(
        1 if job in (windows.SlidingActivity, windows.TradingBursts) else 0
    )
    for batch in deliveries[1:]:
        source.deliver(job(spark, path).start, batch)
    assert_same_rows(
        job(spark, path).read(),
        connect_duckdb(awkward_dir).sql(definition).to_arrow_table(),
    )


def test_failure_between_outbox_and_state_writes_does_not_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    source = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)
    notifier = monitors.AnomalyNotifier(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(monitors.SnapshotTable, "publish", lambda *_: 1 / 0)
        source.deliver(
            notifier.start, [bar("10:00", closed=102.0), bar("10:14", closed=102.0)]
        )
    assert notifier.read().count() == 1
    source.deliver(
        notifier.start, [bar("10:15", 300), bar("10:15", closed=98.0, exchange="BSE")]
    )
    assert values(
        notifier.read(), "window_start", "anomaly_type", "suppressed_before"
    ) == [
        (at("10:00"), "PRICE", 0),
        (at("10:15"), "PRICE_AND_VOLUME", 1),
    ]


def test_tick_within_allowed_lateness_prevents_silence_alert(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, TICK_SCHEMA)
    monitor = monitors.SilenceMonitor(spark, str(tmp_path / "out"))
    source.deliver(
        monitor.start,
        [tick("10:02", symbol="GONE"), tick("10:02", symbol="SLOW"), tick("10:15")],
    )
    assert monitor.read().isEmpty()
    source.deliver(
        monitor.start,
        [tick("10:04", symbol="GONE"), tick("10:07", symbol="SLOW"), tick("10:18")],
    )
    assert values(monitor.read(), "symbol", "alert_time") == [("GONE", at("10:07"))]


def test_late_ticks_are_routed_to_side_table_and_cutoff_persists_across_restarts(
    spark, tmp_path
):
    source = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    reports = {}
    for batch in (
        [tick("10:30:00.000999", 1), tick("09:00", 2), tick("23:00", -1)],
        [tick("10:20", 3), tick("10:20:00.000001", 4)],
        [tick("10:19", 5)],
    ):
        router = monitors.LateTickRouter(
            spark, str(tmp_path / "out"), report=reports.__setitem__
        )
        source.deliver(router.start, batch)
    source.forget_commits(2)
    source.run(router.start)
    assert values(router.read(), "price", "cutoff") == [
        (3, at("10:20")),
        (5, at("10:20")),
    ]
    assert values(router.read_timely(), "price") == [1, 2, 4]
    assert reports == {0: 0, 1: 1, 2: 1}


def test_tick_joins_once_with_quote_arriving_after_restart(spark, tmp_path):
    ticks = FileStreamHarness(spark, tmp_path / "ticks", TICK_SCHEMA)
    quotes = FileStreamHarness(spark, tmp_path / "quotes", QUOTE_SCHEMA)
    check = windows.QuoteCheck(spark, str(tmp_path / "out"))
    start = partial(check.start, quotes=quotes.stream())
    quote = {
        "ticker": "AAA.NS",
        "bar_time": at("10:00"),
        "close": 100.0,
        "fetched_at": at("10:01"),
    }
    ticks.deliver(start, [tick("10:00:10", 101.0), tick("10:00:20", 100.9)])
    for _ in range(2):
        quotes.land([quote, quote])
        ticks.run(start)
    assert values(check.read(), "price", "difference_pct") == [(101, 1)]


def make_quote(
    bar_time: str, fetched_at: str, ticker: str = "AAA.NS", close: float | None = 100.0
) -> dict:
    return {
        "ticker": ticker,
        "bar_time": at(bar_time),
        "close": close,
        "fetched_at": at(fetched_at),
    }


def test_unmatchable_quotes_advance_watermark_without_remaining_in_state(
    spark, tmp_path
):
    ticks = FileStreamHarness(spark, tmp_path / "ticks", TICK_SCHEMA)
    quotes = FileStreamHarness(spark, tmp_path / "quotes", QUOTE_SCHEMA)
    check = windows.QuoteCheck(spark, f"{tmp_path}/out")
    runner = Runner(f"{tmp_path}/progress", every=None)
    ticks.land([tick("10:40")])
    quotes.land([make_quote("10:39", "10:40", "AAA.BO"), make_quote("09:00", "10:35")])
    query = check.start(ticks.stream(), runner, quotes.stream())
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1

    ticks.land([tick("10:29", 110.0), tick("10:31", 120.0)])
    quotes.land([make_quote("10:29", "10:32"), make_quote("10:31", "10:32")])
    check.start(ticks.stream(), runner, quotes.stream()).awaitTermination()
    assert values(check.read(), "price") == [120]


def test_quote_check_prefilters_before_rounding_and_retains_edge_cases(
    spark, tmp_path, capsys
):
    ticks = FileStreamHarness(spark, tmp_path / "ticks", TICK_SCHEMA)
    quotes = FileStreamHarness(spark, tmp_path / "quotes", QUOTE_SCHEMA)
    tick_rows = [
        tick(f"10:00:0{n}", price)
        for n, price in enumerate((100.99994, 100.99996, 99.00004, 99.00006, None))
    ]
    tick_rows += [tick("10:01:59.999999", 105.0)] * 2 + [
        tick("10:00", 106.0, symbol=""),
        tick("10:00", 107.0, symbol=None),
    ]
    quote_rows = [make_quote("10:00", "10:01")] * 2 + [
        make_quote("10:00", "10:02", close=None)
    ]
    quote_rows += [
        make_quote("10:01", "10:11:59.999999"),
        make_quote("10:01", "10:12"),
        make_quote("10:00", "10:00", ".NS"),
    ]
    ticks.land(tick_rows)
    quotes.land(quote_rows)
    check = windows.QuoteCheck(spark, f"{tmp_path}/out")
    query = check.start(
        ticks.stream(), Runner(f"{tmp_path}/progress", every=None), quotes.stream()
    )
    query.awaitTermination()
    assert values(check.read(), "price") == [99.00004, 100.99996, 105, 105, 106]
    assert_same_rows(
        check.read(),
        find_quote_mismatches(
            make_dataframe(spark, tick_rows, TICK_SCHEMA),
            make_dataframe(spark, quote_rows, QUOTE_SCHEMA),
        ),
    )
    query.explain()
    assert re.search(r">= 0\.9999\)+ AND \(abs\(round\(", capsys.readouterr().out)


def test_corrections_are_order_independent_and_idempotent(spark, tmp_path, awkward_dir):
    bronze = load(spark, awkward_dir, "bronze_ticks")
    table = upserts.CorrectedTicks(spark, str(tmp_path))
    for parity in (1, 0, 1):
        table.apply(bronze.filter(f"arrival_no % 2 = {parity}"))
    expected = connect_duckdb(awkward_dir).sql(
        maintenance.SILVER_CORRECTIONS_UPSERT_SQL
    )
    assert_same_rows(table.read(), expected.to_arrow_table())


def test_quote_merge_is_idempotent(spark, tmp_path, awkward_dir):
    quotes = load(spark, awkward_dir, "vendor_quotes")
    revisions = upserts.QuoteRevisions(spark, str(tmp_path))
    revisions.apply(quotes)
    before = revisions.read().toArrow()
    revisions.apply(quotes.filter("fetched_at <= bar_time + INTERVAL 1 MINUTE"))
    assert_same_rows(revisions.read(), before)


def test_baseline_snapshots_count_replayed_batch_once(spark, tmp_path):
    source = FileStreamHarness(spark, tmp_path, BAR_SCHEMA)
    snapshots = upserts.BaselineSnapshots(spark, str(tmp_path / "out"))
    source.deliver(snapshots.start, [bar("10:00", 10), bar("10:00", 5, symbol="OLD")])
    source.forget_commits(0)
    source.deliver(snapshots.start, [])
    source.deliver(snapshots.start, [bar(at("10:00", 3), 0)])
    assert values(
        snapshots.read(), "day(snapshot_date)", "symbol", "bar_count", "avg_volume"
    ) == [
        (2, "AAA", 1, 10),
        (2, "OLD", 1, 5),
        (3, "AAA", 2, 5),
        (3, "OLD", 1, 5),
    ]
