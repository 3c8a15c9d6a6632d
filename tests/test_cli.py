"""Test the CLI end to end, from topic ingestion to the dashboard."""

from datetime import timedelta

import pytest

from tests.support import FileStreamHarness, assert_same_rows, connect_duckdb, tick
from tickloom.cli import STREAM_CONSUMERS, build_parser, main
from tickloom.jobs.reporting import read_gold
from tickloom.plans.medallion import GOLD_BARS_STREAM_SQL, OHLCV_BARS_SQL
from tickloom.schemas import MARKET_TABLE_SCHEMAS, TICK_SCHEMA
from tickloom.streaming.stages import start_bars


def run(command: str) -> None:
    main(command.split())


def test_end_to_end_from_topic_to_dashboard(spark, tmp_path, awkward_dir, capsys):
    run(
        f"replay --ticks {awkward_dir}/silver_ticks.parquet --topic-folder {tmp_path}/topic"
    )
    run(
        f"stream all --root {tmp_path} --topic-folder {tmp_path}/topic --start earliest --drain --show"
    )
    assert "-- Anomalies of delivery 0" in capsys.readouterr().out
    run(f"stream bars --root {tmp_path} --drain")
    run(f"rebuild --bronze {tmp_path}/bronze --output {tmp_path}")
    for root, reference_sql in (
        (tmp_path, GOLD_BARS_STREAM_SQL),
        (tmp_path / "backfill", OHLCV_BARS_SQL),
    ):
        bars_df, anomalies_df = read_gold(spark, f"{root}/bars", f"{root}/anomalies")
        assert_same_rows(
            bars_df, connect_duckdb(awkward_dir).sql(reference_sql).to_arrow_table()
        )
        assert not anomalies_df.isEmpty()

    gold_args = f"--bars {tmp_path}/bars --anomalies {tmp_path}/anomalies"
    run(f"report {gold_args} --output {tmp_path}/report")
    assert "-- symbol_summary" in capsys.readouterr().out
    run(f"dashboard {gold_args} --symbol FLAT --limit 3")
    output = capsys.readouterr().out
    assert "-- Freshness" in output and "FLAT" in output and "HOT" not in output


@pytest.mark.parametrize(
    "command",
    [
        "publish --quotes {vendor_quotes} --watchlists {watchlists} --skipped {out}-skipped --topic-folder {out}",
        "quarantine --bronze {bronze_ticks} --output {out}",
        "dead-letters --messages {tick_messages} --output {out}",
        "archive --bronze {silver_ticks} --output {out}",
        "follow price-board --input {silver_ticks} --output {out} --checkpoint {out}-progress --drain",
        "check-quotes --ticks {silver_ticks} --quotes {vendor_quotes} --output {out} --checkpoint {out}-c --drain",
        "check-topic --messages {tick_messages} --topic-folder {out}",
        "dashboard --bars {minute_bars} --anomalies {out}-none --output {out}",
        "live-dashboard --bars {minute_bars} --anomalies {out}-none --output {out} --drain",
        "handover --bronze {bronze_ticks} --root {out} --at 2030-01-01T00:00 --drain",
        "query daily_bars --data {data} --output {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_commands_write_output_tables(spark, tmp_path, awkward_dir, command):
    table_paths = {
        name: f"{awkward_dir}/{name}.parquet" for name in MARKET_TABLE_SCHEMAS
    }
    run(command.format(**table_paths, data=awkward_dir, out=tmp_path / "out"))
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_readers_handle_bar_table_with_no_data_files(spark, tmp_path):
    FileStreamHarness(spark, tmp_path, TICK_SCHEMA).deliver(
        lambda *args: start_bars(*args, f"{tmp_path}/bars"), [tick("10:00")]
    )
    assert [entry.name for entry in (tmp_path / "bars").iterdir()] == [
        "_spark_metadata"
    ]
    gold_args = f"--bars {tmp_path}/bars --anomalies {tmp_path}/anomalies"
    run(f"dashboard {gold_args}")
    run(f"dashboard {gold_args} --output {tmp_path}/dashboard")
    run(f"report {gold_args} --output {tmp_path}/report")
    run(
        f"follow baselines --input {tmp_path}/bars --output {tmp_path}/out --checkpoint {tmp_path}/progress --drain"
    )


def test_job_rejects_table_missing_required_columns(spark, tmp_path, awkward_dir):
    path_args = f"--input {awkward_dir}/silver_ticks.parquet --output {tmp_path}/out --checkpoint {tmp_path}/progress"
    with pytest.raises(SystemExit, match="arrival_no"):
        run(f"follow corrections {path_args} --drain")


@pytest.mark.parametrize(
    ("flags", "every"),
    [
        ("", timedelta(seconds=10)),
        ("--every 2", timedelta(seconds=2)),
        ("--drain", None),
    ],
)
def test_trigger_interval_is_ten_seconds_unless_overridden(flags, every):
    parser = build_parser()
    assert (
        parser.parse_args(f"stream silver --root tables {flags}".split()).every == every
    )
    for job in STREAM_CONSUMERS:
        assert (
            parser.parse_args(
                f"follow {job} --input a --output b --checkpoint c {flags}".split()
            ).every
            == every
        )
