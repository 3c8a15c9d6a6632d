"""Tests for batch job outputs and idempotency."""

import logging
import random

import pyarrow.parquet as pq
import pytest

from tests.awkward_market import write_market_data
from tests.support import (
    FileStreamHarness,
    make_arrow_table,
    assert_same_rows,
    at,
    bar,
    connect_duckdb,
    make_dataframe,
    tick,
    values,
)
from tickloom.jobs import backfill, housekeeping, publishing, reporting, restatement
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.restatement import RestatableGold
from tickloom.operators import baselines, views
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.codec import decode_ticks
from tickloom.plans.maintenance import ANOMALY_RESTATEMENT_SQL
from tickloom.schemas import BAR_SCHEMA, LANDED_TICK_SCHEMA, TICK_SCHEMA
from tickloom.sources import sinks
from tickloom.sources.sinks import replace_table
from tickloom.sources.tables import load
from tickloom.sources.topics import FolderTopic


@pytest.fixture(scope="module")
def bars(spark):
    history = [
        bar(f"10:{minute:02}", closed=100.0 + minute % 3) for minute in range(20)
    ]
    return make_dataframe(
        spark,
        [
            *history,
            bar("10:30", 7, symbol="All"),
            bar("10:30", 8, symbol="All", exchange=None),
        ],
        BAR_SCHEMA,
    )


def test_published_records_match_returned_ticks(spark, tmp_path, awkward_dir, caplog):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quotes_df = load(spark, awkward_dir, "vendor_quotes")
    with caplog.at_level(logging.WARNING, "tickloom"):
        ticks_df = publishing.publish_quotes(
            quotes_df, quotes_df, topic, f"{tmp_path}/skipped"
        )
    assert_same_rows(decode_ticks(topic.read()), ticks_df.drop("ticker"))
    skipped_tickers = values(spark.read.parquet(f"{tmp_path}/skipped"), "ticker")
    assert sorted(values(ticks_df, "ticker") + skipped_tickers) == sorted(
        set(values(quotes_df, "ticker"))
    )
    assert "Skipped" in caplog.text


def test_quarantine_splits_bronze_and_is_idempotent(spark, tmp_path, awkward_dir):
    bronze_df = load(spark, awkward_dir, "bronze_ticks")
    for _ in range(2):
        tables = housekeeping.quarantine(bronze_df, str(tmp_path))
    assert_same_rows(
        tables["valid"].unionByName(tables["quarantine"].drop("reasons")), bronze_df
    )


def test_rebuild_overwrites_output_tables(spark, tmp_path):
    for prices in ((100.0, 105.0), (100.0, 100.5)):
        ticks = [tick(f"10:00:0{second}", price) for second, price in enumerate(prices)]
        backfill.rebuild(
            make_dataframe(spark, ticks, LANDED_TICK_SCHEMA), str(tmp_path)
        )
    layers = ("silver", "bars", "anomalies")
    silver_df, bars_df, anomalies_df = (
        spark.read.parquet(f"{tmp_path}/backfill/{layer}") for layer in layers
    )
    assert (
        silver_df.count() == 2
        and values(bars_df, "close_price") == [100.5]
        and anomalies_df.isEmpty()
    )


def test_rescore_is_idempotent(spark, bars, tmp_path):
    for _ in range(2):
        backfill.rescore(bars, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/backfill/anomalies").count() == 13


def test_rebuild_supports_bronze_without_arrival_order(spark, tmp_path):
    ticks = [tick("10:00", 2.0, event_id="b"), tick("10:00", 1.0, event_id="a")]
    make_dataframe(spark, ticks, TICK_SCHEMA).write.parquet(f"{tmp_path}/bronze")
    bronze_df, arrival_order = backfill.read_bronze(spark, f"{tmp_path}/bronze")
    assert values(
        backfill.rebuild(bronze_df, str(tmp_path), arrival=arrival_order).silver,
        "event_id",
    ) == ["a"]


def test_repair_preserves_unaffected_bars_and_is_idempotent(spark, tmp_path):
    bronze_ticks = [
        tick("10:00:10", 1.0, ingested_at=at("10:10:10")),
        tick("10:00:20", 2.0, ingested_at=at("10:10:21")),
        tick("10:01:00", 3.0),
        tick("10:02:00", 4.0, ingested_at=at("11:00")),
    ]
    ticks_df = backfill.mark_late(
        make_dataframe(spark, bronze_ticks, LANDED_TICK_SCHEMA)
    )
    table = backfill.RepairableBars(spark, str(tmp_path))
    table.store_timely(ticks_df)
    assert values(table.read(), "close_price") == [1, 3]
    for _ in range(2):
        table.repair(ticks_df)
        assert values(table.read(), "tick_count", "close_price") == [
            (1, 3),
            (1, 4),
            (2, 2),
        ]
        assert values(table.repairs(), "action", "old_close_price") == [
            ("inserted", None),
            ("updated", 1),
        ]


def test_repair_requires_only_late_ticks(spark, tmp_path):
    def make_flagged_ticks(*ticks):
        return backfill.mark_late(make_dataframe(spark, ticks, LANDED_TICK_SCHEMA))

    table = backfill.RepairableBars(spark, str(tmp_path))
    late_fields = {"ingested_at": at("11:00"), "exchange": None}
    table.store_timely(
        make_flagged_ticks(
            tick("10:00:10", 2.0, 10, exchange=None),
            tick("10:00:30", 3.0, 10, exchange=None),
        )
    )
    first_tick = tick("10:00:05", 9.0, 5, **late_fields)
    last_tick = tick("10:00:50", 1.0, 1, **late_fields)
    columns = (
        "action",
        "tick_count",
        "total_volume",
        "late_ticks",
        "open_price",
        "close_price",
        "old_close_price",
    )
    for _ in range(2):
        table.repair(make_flagged_ticks(first_tick))
        assert values(table.repairs(), *columns) == [("updated", 3, 25, 1, 9, 3, 3)]
    backfill.RepairableBars(spark, str(tmp_path)).repair(
        make_flagged_ticks(first_tick, last_tick)
    )
    assert values(table.repairs(), *columns) == [("updated", 4, 26, 2, 9, 1, 3)]


def test_restated_anomalies_match_full_rebuild(spark, tmp_path):
    late_fields = {"ingested_at": at("11:00")}
    on_time_ticks = [
        tick("10:00", volume=10),
        tick("10:01", volume=30),
        tick("10:02", volume=900),
        tick("10:03"),
    ]
    late_ticks = [
        tick("10:00:30", volume=1, **late_fields),
        tick("10:02:30", 102.0, **late_fields),
        tick("10:03:30", 98.0, **late_fields),
    ]
    bronze_df = make_dataframe(spark, on_time_ticks + late_ticks, LANDED_TICK_SCHEMA)
    gold = RestatableGold(spark, f"{tmp_path}/gold")
    gold.store_timely(backfill.mark_late(bronze_df))
    for _ in range(2):
        gold.restate(
            backfill.mark_late(make_dataframe(spark, late_ticks, LANDED_TICK_SCHEMA))
        )
    assert_same_rows(
        gold.anomalies(), backfill.rebuild(bronze_df, str(tmp_path)).anomalies
    )
    assert values(gold.restatements(), "action", "late_ticks", "new_avg_volume") == [
        ("raised", 1, 314),
        ("reclassified", 1, 20.5),
        ("retracted", 0, 11),
    ]


def test_restatement_scores_subsequent_bars_once_and_compares_only_anomalies(
    spark, tmp_path, monkeypatch
):
    on_time_ticks = [tick(f"10:{minute:02}") for minute in range(60)]
    late_tick = tick("10:50:30", ingested_at=at("12:00"))
    ticks_df = backfill.mark_late(
        make_dataframe(spark, [*on_time_ticks, late_tick], LANDED_TICK_SCHEMA)
    )
    gold = RestatableGold(spark, str(tmp_path))
    gold.store_timely(ticks_df)

    def record_input_counts(module, func_name: str) -> list[int]:
        counts, original = [], getattr(module, func_name)
        monkeypatch.setattr(
            module,
            func_name,
            lambda *args, **kwargs: counts.append(args[0].count())
            or original(*args, **kwargs),
        )
        return counts

    scored_counts = record_input_counts(baselines, "with_running_totals")
    compared_counts = record_input_counts(restatement, "_changes")
    gold.restate(ticks_df)
    assert (scored_counts, compared_counts) == ([10 + 1], [0])


def test_restatement_handles_null_exchanges_duplicates_and_new_bars(spark, tmp_path):
    def make_late_tick(*args, **fields) -> dict:
        return tick(*args, **fields, ingested_at=at("12:00", 9))

    spike = tick("10:01", volume=30, exchange=None)
    on_time_ticks = [
        tick("10:00", volume=10),
        spike,
        spike,
        tick("10:01:01", volume=5),
        tick(at("10:00", 4), volume=40),
    ]
    on_time_ticks += [
        tick(f"10:0{minute}", volume=9 * (minute // 2), symbol="")
        for minute in range(3)
    ]
    on_time_ticks += [
        tick("10:00", symbol=None),
        tick(None),
        tick("10:05", volume=None),
    ]
    first_batch = [
        make_late_tick("10:00:30", volume=1, event_id="again"),
        make_late_tick("10:01:30", 102.0, exchange=None, event_id="again"),
    ]
    first_batch += [
        make_late_tick(at("10:00", 3), volume=0),
        make_late_tick("10:00:30", symbol=""),
        make_late_tick("10:03", volume=99, symbol=""),
    ]
    first_batch += [
        make_late_tick("10:00", symbol="NEW"),
        make_late_tick("10:00:30", 90.0, symbol="NEW"),
    ]
    second_batch = [
        make_late_tick(at("10:00", 1), volume=2, exchange=None),
        make_late_tick(at("10:00:30", 4), 50.0),
    ]

    gold = RestatableGold(spark, f"{tmp_path}/gold")
    gold.store_timely(
        backfill.mark_late(make_dataframe(spark, on_time_ticks, LANDED_TICK_SCHEMA))
    )
    gold.restate(
        backfill.mark_late(make_dataframe(spark, first_batch, LANDED_TICK_SCHEMA))
    )
    expected = connect_duckdb(
        write_market_data(tmp_path, {"bronze_ticks": on_time_ticks + first_batch})
    ).sql(ANOMALY_RESTATEMENT_SQL)
    assert_same_rows(gold.restatements(), expected.to_arrow_table())
    assert values(gold.restatements(), "action") == ["raised"] * 4 + ["reclassified"]
    gold.restate(
        backfill.mark_late(
            make_dataframe(spark, first_batch + second_batch, LANDED_TICK_SCHEMA)
        )
    )
    bronze_df = make_dataframe(
        spark, on_time_ticks + first_batch + second_batch, LANDED_TICK_SCHEMA
    )
    assert_same_rows(
        gold.anomalies(), backfill.rebuild(bronze_df, str(tmp_path)).anomalies
    )


def test_archive_overwrites_only_affected_date_partition(spark, tmp_path):
    archive = housekeeping.BronzeArchive(spark, str(tmp_path))
    archive.write(
        make_dataframe(
            spark,
            [tick(at("10:00", 2), 1), tick(at("10:00", 3), 2), tick(None, 3)],
            LANDED_TICK_SCHEMA,
        )
    )
    files_before = set(archive.read().inputFiles())
    archive.write(make_dataframe(spark, [tick(at("11:00", 3), 4)], LANDED_TICK_SCHEMA))
    assert values(spark.read.parquet(str(tmp_path)), "price") == [1, 3, 4]
    assert [
        "event_date=2024-01-03" in path
        for path in files_before - set(archive.read().inputFiles())
    ] == [True]


def test_archive_rejects_write_that_differs_from_source(spark, tmp_path, monkeypatch):
    archive = housekeeping.BronzeArchive(spark, str(tmp_path))
    original_stage = sinks._stage
    archive.write(make_dataframe(spark, [tick("10:00", 1)], LANDED_TICK_SCHEMA))
    monkeypatch.setattr(
        sinks,
        "_stage",
        lambda root, df, partition_by: original_stage(
            root, df.replace("test", "damaged"), partition_by
        ),
    )
    with pytest.raises(housekeeping.ArchiveMismatchError):
        archive.write(make_dataframe(spark, [tick("10:00", 2)], LANDED_TICK_SCHEMA))
    assert values(archive.read(), "price", "source") == [(1, "test")]


def test_write_digests_is_idempotent(spark, tmp_path, awkward_dir):
    inputs = load(spark, awkward_dir, "watchlists"), detect_anomalies(
        load(spark, awkward_dir, "minute_bars")
    )
    first_result = reporting.write_digests(*inputs, str(tmp_path)).toArrow()
    assert_same_rows(reporting.write_digests(*inputs, str(tmp_path)), first_result)
    assert spark.read.parquet(str(tmp_path)).count() == first_result.num_rows


def test_report_contains_all_sections(bars, tmp_path, capsys):
    sections = reporting.write_report(bars, detect_anomalies(bars), str(tmp_path))
    assert [row.symbol for row in sections["symbol_summary"].collect()] == [
        "AAA",
        "All",
    ]
    assert values(sections["busiest_bars"], "row_no") == list(range(1, 11))
    assert values(sections["anomaly_counts"], "symbol", "anomaly_count") == [
        ("AAA", 13)
    ]
    assert values(sections["record_counts"], "bar_count", "anomaly_count") == [(22, 13)]
    assert "anomaly_type: string" in capsys.readouterr().out


def test_dashboard_page_filters_to_selected_symbol(bars):
    page = reporting.build_dashboard_page(bars, detect_anomalies(bars), "AAA", limit=3)
    assert values(page["Market overview"], "window_start", "close_price") == [
        (at("10:19"), 101)
    ]
    assert values(page["Market overview"], "price_label") == ["₹101.00"]
    assert values(page["Charts"], "point_no", "close_price") == [
        (1, 102),
        (2, 100),
        (3, 101),
    ]
    assert values(page["Bars"], "row_no", "close_price") == [
        (1, 101),
        (2, 100),
        (3, 102),
    ]
    assert values(page["Anomalies"], "window_start") == [
        at("10:16"),
        at("10:17"),
        at("10:19"),
    ]
    assert tuple(page["Anomaly summary"].first()) == (13, 13, 0, 0)
    assert (
        page["Latest records"].count() == 10
        and "avg_price" not in page["Latest records"].columns
    )
    assert values(page["Freshness"], "latest_window_end") == [at("10:20")]


def test_symbol_named_all_is_not_treated_as_wildcard(bars):
    assert values(views.get_recent_bars(bars, "All"), "row_no", "exchange") == [
        (1, None),
        (2, "NSE"),
    ]
    assert tuple(
        views.compute_anomaly_breakdown(detect_anomalies(bars), "All").first()
    ) == (0, 0, 0, 0)


def test_dashboard_handles_missing_anomaly_table_and_missing_columns(
    spark, bars, tmp_path
):
    replace_table(bars.drop("tick_count", "exchange"), f"{tmp_path}/bars")
    tables = Dashboard(
        spark, f"{tmp_path}/bars", f"{tmp_path}/none", str(tmp_path)
    ).refresh("AAA", 5)
    assert [row.symbol for row in tables["symbols"].collect()] == ["AAA", "All"]
    assert values(tables["newest_bars"], "selection") == ["AAA"] * 5
    assert values(tables["summary"], "close_price", "total_anomalies") == [(101, 0)]
    assert (
        "tick_count" not in tables["summary"].columns
        and tables["newest_anomalies"].isEmpty()
    )


def test_incremental_refresh_reads_only_new_files(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path / "gold tables", BAR_SCHEMA)

    def refresh_tiles():
        tables = Dashboard(
            spark, str(harness.path), f"{tmp_path}/none", f"{tmp_path}/out"
        ).refresh()
        return values(
            tables["tiles"], "selection", "state", "bar_count", "volume_label"
        )

    assert refresh_tiles() == [(None, "no_data", 0, None)]
    harness.land([bar("10:05", 1234), bar("10:00", 1, symbol="OLD")])
    refresh_tiles()
    # Overwrite an already processed file so that rereading it would change the result.
    pq.write_table(
        make_arrow_table([bar("11:00", symbol="ALTERED")], BAR_SCHEMA),
        harness.path / "0.parquet",
    )
    harness.land([bar("10:01", 7)])
    expected_state = "no_anomalies"
    expected = [
        (None, expected_state, 3, "1,234"),
        ("AAA", expected_state, 2, "1,234"),
        ("OLD", expected_state, 1, "1"),
    ]
    assert refresh_tiles() == refresh_tiles() == expected


def test_overwriting_bars_triggers_full_refresh(spark, bars, tmp_path):
    dashboard = Dashboard(
        spark, f"{tmp_path}/bars", f"{tmp_path}/none", f"{tmp_path}/out"
    )
    for df in (bars, bars.filter("symbol = 'All'")):
        replace_table(df, f"{tmp_path}/bars")
        tiles_df = dashboard.tiles()
    assert values(tiles_df, "selection", "bar_count") == [(None, 2), ("All", 2)]


def test_labels_match_python_formatting(spark):
    rng = random.Random(7)
    numbers = [
        0.005,
        -0.005,
        0.125,
        0.375,
        -0.001,
        -0.0,
        1.005,
        2.675,
        999.995,
        -1234567.895,
    ]
    numbers += [rng.randrange(-(10**8), 10**8) / 200 for _ in range(500)]
    rows = [
        bar("10:00", 2**40, symbol=f"{n:03}", ticks=1234)
        | {"price_change": number, "price_change_pct": number}
        for n, number in enumerate(numbers)
    ]
    labels_df = views.build_overview_labels(make_dataframe(spark, rows, BAR_SCHEMA))
    assert values(
        labels_df,
        "symbol",
        "change_label",
        "change_pct_label",
        "volume_label",
        "ticks_label",
    ) == [
        (f"{n:03}", f"₹{number:,.2f}", f"{number:.2f}%", f"{2**40:,}", "1234")
        for n, number in enumerate(numbers)
    ]
