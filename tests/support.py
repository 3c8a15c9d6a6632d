"""Test helpers for building small synthetic market datasets and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.plans import shared_sql
from tickloom.schemas import MARKET_TABLE_SCHEMAS
from tickloom.sources.tables import stream_table
from tickloom.streaming.runner import Runner

_arrival_counter = count(1)


def at(time: str | datetime, day: int = 2) -> datetime:
    """Convert a time of day to a UTC datetime in January 2024. Datetimes are returned unchanged."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(f"2024-01-{day:02}T{time}").replace(tzinfo=UTC)


def tick(time, price=100.0, volume=1, symbol="AAA", exchange="NSE", **fields) -> dict:
    """Build a bronze tick with a monotonically increasing arrival number."""
    arrival_no = next(_arrival_counter)
    return {
        "arrival_no": arrival_no,
        "event_id": f"e{arrival_no}",
        "symbol": symbol,
        "exchange": exchange,
        "price": price,
        "volume": volume,
        "event_time": time and at(time),
        "source": "test",
        "ingested_at": at(time or "10:00"),
    } | fields


def bar(
    time, volume=100, opened=100.0, closed=None, symbol="AAA", exchange="NSE", ticks=2
) -> dict:
    """Build a one-minute OHLCV bar. The close price equals the open price unless ``closed`` is given."""
    closed = opened if closed is None else closed
    return {
        "symbol": symbol,
        "exchange": exchange,
        "window_start": at(time),
        "window_end": at(time) + timedelta(minutes=1),
        "open_price": opened,
        "high_price": max(opened, closed),
        "low_price": min(opened, closed),
        "close_price": closed,
        "avg_price": round((opened + closed) / 2, 4),
        "price_change": round(closed - opened, 4),
        "price_change_pct": round((closed - opened) / opened * 100, 4),
        "total_volume": volume,
        "tick_count": ticks,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for one column, otherwise tuples. Timestamps are in UTC."""
    rows = _sorted_rows(df.selectExpr(*columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


class FileStreamHarness:
    """Feed a streaming query from a directory, restarting it from its checkpoint on each ``deliver`` call."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: StructType):
        self.path = base_dir / "inbox"
        self.path.mkdir(parents=True)
        self.checkpoint = base_dir / "checkpoint"
        self._spark = spark
        self._schema = schema
        self._files = count()

    def land(self, rows: Iterable[Mapping]) -> None:
        pq.write_table(
            make_arrow_table(rows, self._schema),
            self.path / f"{next(self._files)}.parquet",
        )

    def stream(self) -> DataFrame:
        return stream_table(self._spark, str(self.path), self._schema)

    def run(self, start_query) -> None:
        start_query(
            self.stream(), Runner(str(self.checkpoint), every=None)
        ).awaitTermination()

    def deliver(self, start_query, rows: Iterable[Mapping]) -> None:
        self.land(rows)
        self.run(start_query)

    def forget_commits(self, batch_id: int) -> None:
        """Roll back the checkpoint to simulate a crash after batch ``batch_id`` wrote output but before its commit."""
        for log_name, min_batch_id in (
            ("commits", batch_id),
            ("offsets", batch_id + 1),
        ):
            for entry in (self.checkpoint / log_name).iterdir():
                if int(entry.name.strip(".").partition(".")[0]) >= min_batch_id:
                    entry.unlink()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each market table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in MARKET_TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def to_unit_vectors(returns: pd.DataFrame) -> pd.DataFrame:
    """Build an L2-normalized vector for each symbol that has at least 20 returns, not all zero."""
    vectors = returns.pivot(index="symbol", columns="minute", values="log_return")
    vectors = vectors[
        (vectors.count(axis=1) >= 20) & (vectors.abs().sum(axis=1) > 0)
    ].fillna(0)
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def load_returns(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT symbol, window_start AS minute, r AS log_return FROM {shared_sql.RETURNS} WHERE exchange = 'NSE'"
        )
        .df()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return _cast_to_utc(df.toArrow()).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        _cast_to_utc(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _cast_to_utc(table: pa.Table) -> pa.Table:
    utc = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            (f.name, utc if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_key(row: Sequence) -> list:
        cells = sorted(
            zip(table.schema.types, row), key=lambda cell: pa.types.is_floating(cell[0])
        )
        return [
            (value is not None, value != value, value if value == value else 0)
            for _, value in cells
        ]

    return sorted(
        zip(*(column.to_pylist() for column in _cast_to_utc(table).columns)),
        key=floats_last_key,
    )


def _same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
