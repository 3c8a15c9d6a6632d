"""Compaction changes a table's file layout without changing the rows returned to batch or streaming readers."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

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
from tickloom.cli import main
from tickloom.jobs import compaction
from tickloom.jobs.compaction import CompactionMismatchError, compact
from tickloom.jobs.dashboard import Dashboard
from tickloom.plans.maintenance import STREAM_TABLE_TOTALS_SQL, compact_stream_tables
from tickloom.schemas import (
    BAR_SCHEMA,
    LANDED_TICK_SCHEMA,
    LONG,
    STRING,
    TICK_SCHEMA,
    schema,
)
from tickloom.session import configured
from tickloom.sources.files import Folder
from tickloom.sources.sinks import AppendTable, replace_table
from tickloom.sources.tables import read_landed, read_table, stream_table
from tickloom.streaming import metered
from tickloom.streaming.metered import MeteredStages
from tickloom.streaming.runner import Runner

NUMBERS_SCHEMA = schema(n=LONG, note=STRING, venue=STRING)
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land(table: Path, n: int, venue: str = "NSE", **columns: str) -> None:
    (partition_dir := table / f"venue={venue}").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{"n": n, **columns}]), partition_dir / f"{n}.parquet"
    )


@pytest.fixture
def table(tmp_path) -> Path:
    for n in range(3):
        land(tmp_path / "a table", n)
    return tmp_path / "a table"


@pytest.fixture
def crowded_table(spark, table):
    """Yield a 200-file table with file listing parallelism reset to Spark's default."""
    for n in range(3, 200):
        land(table, n)
    with configured(spark, {LISTING_PARALLELISM_KEY: "1"}):
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        yield table


def max_stage_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_writer_and_lagging_reader_resume_from_checkpoints_after_compaction(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, TICK_SCHEMA)
    path = f"{tmp_path}/ticks"
    copy_path = f"{tmp_path}/copy"
    lagging_runner = Runner(f"{tmp_path}/follower", every=None)
    for volume in range(5):
        harness.deliver(
            lambda df, runner: runner.append(df, path),
            [tick("10:00", volume=volume)] * 2,
        )
        if volume in (2, 3):
            assert compact(spark, path).files_after == 1
        if volume in (0, 4):
            lagging_runner.append(
                stream_table(spark, path, TICK_SCHEMA), copy_path
            ).awaitTermination()
    assert len(read_table(spark, path, TICK_SCHEMA).inputFiles()) == 2
    for df in (
        read_table(spark, path, TICK_SCHEMA),
        read_table(spark, copy_path, TICK_SCHEMA),
        spark.read.parquet(path),
    ):
        assert values(df, "volume") == sorted([*range(5)] * 2)


def test_new_stream_reads_compacted_rows_exactly_once(spark, table, tmp_path):
    main(["compact", "--table", str(table), "--target-mb", "1"])
    stream_df = stream_table(spark, str(table), NUMBERS_SCHEMA)
    Runner(f"{tmp_path}/progress", every=None).append(
        stream_df, f"{tmp_path}/copy"
    ).awaitTermination()
    assert values(spark.read.parquet(f"{tmp_path}/copy"), "n") == [0, 1, 2]


def test_compaction_preserves_partition_columns_and_added_columns(spark, table):
    compact(spark, str(table))
    land(table, 3, "B%3AE", note="new")
    expected = [(0, None, "NSE"), (1, None, "NSE"), (2, None, "NSE"), (3, "new", "B:E")]
    assert (
        values(read_table(spark, str(table), NUMBERS_SCHEMA), *NUMBERS_SCHEMA.names)
        == expected
    )
    assert compact(spark, str(table))[:2] == (2, 1)
    assert (
        values(read_table(spark, str(table), NUMBERS_SCHEMA), *NUMBERS_SCHEMA.names)
        == expected
    )


def test_compaction_respects_target_file_size_and_is_idempotent(spark, table):
    for n in range(3, 12):
        land(table, n)
    min_file_size = min(file.stat().st_size for file in table.rglob("*.parquet"))
    assert compact(spark, str(table), 2 * min_file_size)[:2] == (12, 12)
    assert compact(spark, str(table), 6 * min_file_size)[:2] == (12, 2)
    files_before = set(table.rglob("*"))
    assert (
        compact(spark, str(table), 6 * min_file_size)[:2] == (2, 2)
        and set(table.rglob("*")) == files_before
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    def fail_move(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_move)
        compact(spark, str(table))
    assert values(read_table(spark, str(table), NUMBERS_SCHEMA), "n") == [0, 1, 2]
    assert compact(spark, str(table))[:2] == (3, 1)
    assert values(read_table(spark, str(table), NUMBERS_SCHEMA), "n") == [0, 1, 2]


def test_compaction_rejects_output_that_differs_from_source(spark, table, monkeypatch):
    # Simulate corrupted staged output.
    monkeypatch.setattr(
        compaction,
        "_read_staged",
        lambda *args: make_dataframe(spark, [{"n": 9}] * 3, NUMBERS_SCHEMA).drop(
            "note"
        ),
    )
    with pytest.raises(CompactionMismatchError):
        compact(spark, str(table))
    assert len(read_table(spark, str(table), NUMBERS_SCHEMA).inputFiles()) == 3


def test_compaction_scans_small_files_once_with_fewer_tasks_than_files(
    spark, crowded_table, monkeypatch
):
    scanned_files = []
    original_totals = compaction._totals
    monkeypatch.setattr(
        compaction,
        "_totals",
        lambda df: scanned_files.extend(df.inputFiles()) or original_totals(df),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "merge")
    try:
        result = compact(spark, str(crowded_table))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (compacted_file,) = (crowded_table / "_merged").rglob("*.parquet")
    assert result == (200, 1, compacted_file.stat().st_size)
    assert len(scanned_files) == 1 and max_stage_tasks(spark, "merge") < 200


def test_streaming_stage_uses_fewer_tasks_than_files(spark, crowded_table, tmp_path):
    def start_copy(df, runner, path):
        queries.append(runner.append(df, path))
        return queries[0]

    crowded_table.rename(tmp_path / "bronze")
    stages = MeteredStages(spark, str(tmp_path))
    queries = []
    stages._drain(start_copy, "bronze", "copy")
    assert (
        stages.consumed["bronze"] == 200
        and max_stage_tasks(spark, queries[0].runId) < 200
    )


def test_bronze_is_not_cached_and_invalid_and_duplicate_ticks_are_each_counted_once(
    spark, tmp_path, monkeypatch
):
    cached_columns = []
    original_cached = metered.cached
    monkeypatch.setattr(
        metered,
        "cached",
        lambda df: cached_columns.append(df.columns) or original_cached(df),
    )
    harness = FileStreamHarness(spark, tmp_path, LANDED_TICK_SCHEMA)
    stages = MeteredStages(spark, f"{tmp_path}/lake")
    duplicate = tick("10:00")
    for batch in (
        [
            duplicate,
            duplicate,
            tick("10:01", symbol=None),
            tick(None, volume=None),
            tick("10:30", volume=7),
        ],
        [tick("10:02", ingested_at=at("11:00")), tick("10:31", volume=-20)],
    ):
        harness.land(batch)
        stages.land(harness.stream())
        stages.catch_up()
    assert stages.consumed == {
        "bronze": 7,
        "silver": 2,
        "bars": 1,
    } and cached_columns == [BAR_SCHEMA.names]
    assert (stages.totals("bronze", "volume"), stages.totals("silver", "volume")) == (
        (7, -9),
        (2, 8),
    )


def test_stage_totals_scan_each_active_file_once(spark, tmp_path, monkeypatch):
    scanned_files = []
    original_read_files = metered.read_files
    monkeypatch.setattr(
        metered,
        "read_files",
        lambda *args: scanned_files.extend(args[1]) or original_read_files(*args),
    )
    stages = MeteredStages(spark, str(tmp_path))
    silver = AppendTable(spark, f"{tmp_path}/silver", TICK_SCHEMA)
    assert stages.totals("silver", "volume") == (0, 0)
    for volume, expected in ((None, (1, 0)), (5, (2, 5))):
        silver.append(
            make_dataframe(spark, [tick("10:00", volume=volume)], TICK_SCHEMA)
        )
        assert stages.totals("silver", "volume") == expected
    for _ in range(2):
        compact(spark, silver.root.path)
        assert stages.totals("silver", "volume") == (2, 5)
    assert [path.partition("/")[0] for path in scanned_files] == [
        "batch_id=0",
        "batch_id=1",
        "_merged",
    ]


def test_compaction_merges_empty_files(spark, tmp_path):
    for n in range(2):
        pq.write_table(
            pa.table({"n": pa.array([], pa.int64())}), tmp_path / f"{n}.parquet"
        )
    assert compact(spark, str(tmp_path))[:2] == (2, 1)
    assert read_table(spark, str(tmp_path), NUMBERS_SCHEMA).isEmpty()


def test_compaction_skips_missing_table_and_rejects_overwritten_table(spark, tmp_path):
    assert compact(spark, f"{tmp_path}/rows") == (0, 0, 0)
    replace_table(spark.range(8), f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="appending"):
        compact(spark, f"{tmp_path}/rows")


def test_compaction_does_not_trigger_full_dashboard_refresh(spark, tmp_path):
    bars = AppendTable(spark, f"{tmp_path}/bars", BAR_SCHEMA)
    for time in ("10:00", "10:01"):
        bars.append(make_dataframe(spark, [bar(time)], BAR_SCHEMA))
    dashboard = Dashboard(
        spark, bars.root.path, f"{tmp_path}/anomalies", f"{tmp_path}/dashboard"
    )
    tiles_before = dashboard.tiles().toArrow()
    compact(spark, bars.root.path)
    assert_same_rows(bars.read(), read_landed(spark, bars.root.path, BAR_SCHEMA))
    # Corrupt the compacted files so that a full refresh would fail.
    for file in (tmp_path / "bars" / "_merged").rglob("*.parquet"):
        file.write_bytes(b"damaged")
    assert_same_rows(dashboard.tiles(), tiles_before)


def test_compacted_stage_tables_retain_and_propagate_all_rows(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report_df = compact_stream_tables(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(STREAM_TABLE_TOTALS_SQL).to_arrow_table()
    assert_same_rows(report_df.select(*expected.column_names), expected)
    rows = report_df.collect()
    delivery_dates = sorted({row.delivery_date for row in rows})
    assert all(
        row.files_after
        <= min(row.files_before, delivery_dates.index(row.delivery_date) + 1)
        for row in rows
    )
    assert max(row.files_before for row in rows) > 10
