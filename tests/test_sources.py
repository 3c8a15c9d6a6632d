"""Test table and topic I/O and checkpoint directory resolution."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import at, make_dataframe, tick, values
from tickloom.functions.clock import HOUR, utc_date
from tickloom.jobs.publishing import replay_ticks
from tickloom.operators.codec import decode_ticks
from tickloom.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, TICK_SCHEMA
from tickloom.sources import sinks
from tickloom.sources.scratch import get_checkpoint_dir
from tickloom.sources.sinks import (
    AppendTable,
    Partitioning,
    PlainTable,
    SnapshotTable,
    UpsertTable,
    latest_by,
)
from tickloom.sources.tables import (
    load,
    read_stored_columns,
    read_table,
    read_table_or_empty,
)
from tickloom.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tickloom.streaming.runner import Runner


def ticks(spark, *prices, day=2):
    return make_dataframe(
        spark, [tick(at("10:00", day), price) for price in prices], TICK_SCHEMA
    )


@pytest.mark.parametrize("read", [read_table_or_empty, read_stored_columns])
def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, tmp_path, read):
    for path in (tmp_path / "missing", tmp_path):
        df = read(spark, str(path), TICK_SCHEMA)
        assert df.schema == TICK_SCHEMA and df.isEmpty()
    # Deliberately write an invalid Parquet file.
    (tmp_path / "part-0.parquet").write_text("This is not what a table looks like.")
    with pytest.raises(Exception, match="(?i)parquet"):
        read(spark, str(tmp_path), TICK_SCHEMA).collect()


def test_append_is_idempotent_and_skips_empty_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), TICK_SCHEMA)
    row_counts = [
        table.append(ticks(spark, *prices), batch_id)
        for batch_id, prices in ((0, [1, 2]), (0, [9]), (1, []), (2, [3]))
    ]
    assert row_counts == [2, 0, 0, 1]
    assert values(spark.read.parquet(str(tmp_path)), "price") == [1, 2, 3]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "batch_id=0",
        "batch_id=2",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), TICK_SCHEMA)
    table.replace(ticks(spark, 1, 2))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            table.read().filter("price = 1 OR raise_error('task failed') IS NULL")
        )
    assert values(table.read(), "price") == [1, 2]
    table.replace(ticks(spark, 3))
    assert values(table.read(), "price") == [3]


@pytest.mark.parametrize(
    "table",
    [PlainTable, partial(SnapshotTable, schema=TICK_SCHEMA)],
    ids=["plain", "snapshot"],
)
def test_retention_deletes_only_old_versions_written_by_same_instance(
    spark, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(sinks, "RETAINED_VERSIONS", 1)
    table(spark, str(tmp_path)).replace(ticks(spark, 0))
    reopened_table = table(spark, str(tmp_path))
    for price in range(1, 5):
        reopened_table.replace(ticks(spark, price))
    files = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    assert sorted(
        price for file in files for price in file.read()["price"].to_pylist()
    ) == [0, 3, 4]


def test_plain_table_refuses_to_overwrite_external_files_and_preserves_session_config(
    spark, tmp_path
):
    ticks(spark, 1).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(ValueError, match="did not write"):
        PlainTable(spark, f"{tmp_path}/foreign").replace(ticks(spark, 2))
    PlainTable(spark, f"{tmp_path}/own").replace(ticks(spark, 2))
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def make_date_partitioned_table(spark, path, *keys):
    return UpsertTable(
        spark,
        str(path),
        TICK_SCHEMA,
        Partitioning("date", utc_date("event_time")),
        latest_by(*keys),
    )


def test_repeated_partition_writes_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "UNFOLDED_WRITES", 2)
    table = make_date_partitioned_table(spark, tmp_path, "event_time")
    for price, day in ((1, 3), (2, 2), (3, 2), (4, 2)):
        table.upsert(ticks(spark, price, day=day))
    result = make_date_partitioned_table(spark, tmp_path, "event_time").read()
    assert values(result, "price") == [1, 4] and len(result.inputFiles()) == 2
    for price in (5, 6):
        table.upsert(ticks(spark, price))
    assert values(table.read(), "price") == [1, 6] and table.numbers() == [
        0,
        4,
        5,
        6,
        7,
    ]


def test_upsert_matches_null_keys(spark, tmp_path):
    table = make_date_partitioned_table(
        spark, tmp_path, "symbol", "exchange", "event_time"
    )
    table.upsert(
        make_dataframe(
            spark,
            [tick("10:00", 1, exchange=None), tick("10:00", 2), tick(None, 3)],
            TICK_SCHEMA,
        )
    )
    table.upsert(
        make_dataframe(
            spark,
            [tick("10:00", 4, exchange=None), tick("10:00", 5, exchange="")],
            TICK_SCHEMA,
        )
    )
    assert values(table.read(), "price") == [2, 3, 4, 5]


def test_folder_topic_partitions_by_symbol_and_preserves_order(
    spark, tmp_path, sample_dir
):
    topic = FolderTopic(spark, str(tmp_path))
    replay_ticks(load(spark, sample_dir, "silver_ticks"), topic)
    position_columns = ["partition_no", "offset_no"]
    published = values(
        decode_ticks(topic.read(), keep=position_columns),
        "symbol",
        *position_columns,
        "event_time",
    )
    assert {partition for _, partition, *_ in published} == {0, 1, 2}
    for (symbol, partition, _, event_time), next_row in zip(published, published[1:]):
        assert next_row[0] != symbol or (
            next_row[1] == partition and next_row[3] > event_time
        )


def test_offsets_are_contiguous_across_published_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    symbols_by_hour = {10: "ABCDEF", 11: "A", 12: "ABCDEF"}
    rows = [
        tick(f"{hour}:0{n}", symbol=symbol)
        for hour in symbols_by_hour
        for symbol in symbols_by_hour[hour]
        for n in range(2)
    ]
    replay_ticks(make_dataframe(spark, rows, TICK_SCHEMA), topic, slices=HOUR)
    assert len(list(tmp_path.iterdir())) == 3
    published = decode_ticks(topic.read(), keep=["partition_no", "offset_no"])
    for partition in set(values(published, "partition_no")):
        offsets, event_times = zip(
            *values(
                published.filter(f"partition_no = {partition}"),
                "offset_no",
                "event_time",
            )
        )
        assert list(offsets) == list(range(len(offsets))) and list(
            event_times
        ) == sorted(event_times)


@pytest.mark.parametrize(
    ("start", "expected"), [("latest", ["b", "c"]), ("earliest", ["a", "b", "c"])]
)
def test_subscriber_respects_starting_offsets_and_resumes_from_checkpoint(
    spark, tmp_path, start, expected
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    runner = Runner(str(tmp_path / "checkpoint"), every=None)
    for value in (b"a", b"b", b"c"):
        topic.publish(
            make_dataframe(spark, [{"key": None, "value": value}], RECORD_SCHEMA)
        )
        runner.append(
            topic.subscribe(runner.checkpoint, start), str(tmp_path / "out")
        ).awaitTermination()
    assert (
        values(
            read_table(spark, str(tmp_path / "out"), MESSAGE_SCHEMA), "string(value)"
        )
        == expected
    )


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "ticks")
    broker_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    assert topic.writer_options() == broker_options | {"topic": "ticks"}
    assert topic.reader_options() == broker_options | {
        "subscribe": "ticks",
        "startingOffsets": "latest",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    assert (
        from_kafka_records(spark.createDataFrame([], kafka_schema)).schema
        == MESSAGE_SCHEMA
    )


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_read_from_session_config():
    session = mock_session("yarn", "hdfs://cluster.example/scratch")
    assert get_checkpoint_dir(session) == "hdfs://cluster.example/scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster.example/scratch"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session("yarn", None))
