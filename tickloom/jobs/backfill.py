"""Batch backfill and repair of the silver and gold tables. Late ticks are never dropped for lateness."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import to_micros, period_start, utc_date
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.bars import (
    BAR_AGGREGATES,
    OHLCV_SCHEMA,
    build_gold_bars,
    aggregate_ohlcv,
)
from tickloom.operators.cleaning import (
    ARRIVAL_ORDER,
    clean_ticks,
    deduplicate_by_arrival,
    valid_ticks,
)
from tickloom.schemas import (
    BAR_KEY,
    DOUBLE,
    LANDED_TICK_SCHEMA,
    LONG,
    TICK_SCHEMA,
    TICK_KEY,
    TIMESTAMP,
    TOPIC_POSITION_SCHEMA,
    schema,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize
from tickloom.sources.sinks import Partitioning, UpsertTable, latest_by, replace_table
from tickloom.sources.tables import read_stored_columns, read_table


class BackfillResult(NamedTuple):
    """The rebuilt tables, read back from storage."""

    silver: DataFrame
    bars: DataFrame
    anomalies: DataFrame


def read_bronze(spark: SparkSession, path: str) -> tuple[DataFrame, Sequence[str]]:
    """Return a bronze table and its arrival-order columns (ingestion metadata or topic position)."""
    bronze = read_stored_columns(
        spark, path, schema(LANDED_TICK_SCHEMA, TOPIC_POSITION_SCHEMA)
    )
    for arrival_columns in (ARRIVAL_ORDER, TOPIC_POSITION_SCHEMA.names):
        if set(arrival_columns) <= set(bronze.columns):
            return read_table(spark, path, bronze.schema), arrival_columns
    # Without arrival metadata, order by the non-key columns to keep deduplication deterministic.
    return read_table(spark, path, TICK_SCHEMA), [
        name for name in TICK_SCHEMA.names if name not in TICK_KEY
    ]


def rebuild(
    bronze: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> BackfillResult:
    """Rebuild the silver, bar and anomaly tables under ``output_dir/backfill`` from the full bronze table."""
    silver = replace_table(
        clean_ticks(bronze, settings, arrival), f"{output_dir}/backfill/silver"
    )
    bars = replace_table(
        build_gold_bars(silver, settings.bar_width), f"{output_dir}/backfill/bars"
    )
    return BackfillResult(silver, bars, rescore(bars, output_dir, settings))


def rescore(
    bars: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect anomalies over the full bar history and overwrite the anomaly table under ``output_dir/backfill``."""
    return replace_table(
        detect_anomalies(bars, settings), f"{output_dir}/backfill/anomalies"
    )


def mark_late(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid, deduplicated ticks, with ``is_late`` set where ingestion delay exceeds the allowed lateness."""
    is_late = f"unix_micros(ingested_at) - unix_micros(event_time) > {to_micros(settings.lateness)}L AS is_late"
    columns = (*TICK_KEY, *ARRIVAL_ORDER, "exchange", "price", "volume", is_late)
    return deduplicate_by_arrival(valid_ticks(bronze, settings).selectExpr(*columns))


class RepairableBars:
    """A bar table that supports merging late ticks. Its methods take ticks from :func:`mark_late`.

    Each bar stores its open and close times, so late ticks can be merged without rereading the original ticks.
    The table also holds a marker row with the ``late_time`` of each merged tick. Bars and markers are committed
    in a single write, so no tick is counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._width = settings.bar_width
        time_fields = dict.fromkeys(("open_time", "close_time", "late_time"), TIMESTAMP)
        table_schema = schema(
            OHLCV_SCHEMA, late_ticks=LONG, old_close_price=DOUBLE, **time_fields
        )
        partitioning = Partitioning("trade_date", utc_date("window_start"))
        self._table = UpsertTable(
            spark, path, table_schema, partitioning, latest_by(*BAR_KEY, "late_time")
        )

    def store_timely(self, ticks: DataFrame) -> None:
        """Aggregate the on-time ticks into bars and upsert them."""
        bars = self._bars(ticks.filter("NOT is_late"))
        self._table.upsert(
            bars.selectExpr(
                "*", "close_price AS old_close_price", "timestamp(NULL) AS late_time"
            )
        )

    def repair(self, ticks: DataFrame) -> None:
        """Merge the late ticks into their bars, skipping any that were already merged."""
        self.commit(self.prepare(ticks))

    def prepare(self, ticks: DataFrame) -> DataFrame:
        """Return the rows to upsert for a repair: the changed bars and a marker row for each newly merged tick.

        Each bar includes its currently stored volume as ``old_volume``, which is null if the repair inserts the bar.
        """
        late_ticks = materialize(
            ticks.filter("is_late").withColumn(
                "window_start", period_start("event_time", self._width)
            )
        )
        existing_rows = materialize(self._table.matching(late_ticks, BAR_KEY))
        unmerged_ticks = late_ticks.join(
            existing_rows.selectExpr("symbol", "late_time AS event_time"),
            list(TICK_KEY),
            "left_anti",
        )
        aggregates = BAR_AGGREGATES | {
            "open_price": "min_by(open_price, open_time)",
            "close_price": "max_by(close_price, close_time)",
            "open_time": "min(open_time)",
            "close_time": "max(close_time)",
            "late_ticks": "sum(late_ticks)",
            "old_close_price": "max(old_close_price)",
        }
        return (
            existing_rows.filter("late_time IS NULL")
            .unionByName(
                self._bars(unmerged_ticks).selectExpr("*", "true AS changed"),
                allowMissingColumns=True,
            )
            .groupBy(*BAR_KEY)
            .agg(
                *alias_columns(
                    **aggregates,
                    changed="bool_or(changed)",
                    old_volume="max(IF(changed, NULL, total_volume))",
                )
            )
            .filter("changed")
            .unionByName(
                unmerged_ticks.selectExpr(*BAR_KEY, "event_time AS late_time"),
                allowMissingColumns=True,
            )
        )

    def commit(self, updates: DataFrame) -> None:
        """Upsert the rows returned by :meth:`prepare`."""
        self._table.upsert(updates)

    def version(self) -> int:
        """Return the table version, which increases whenever the bars change."""
        return self._table.next_number()

    def read(self) -> DataFrame:
        """Return all bars, excluding marker rows."""
        return (
            self._table.read()
            .filter("late_time IS NULL")
            .drop("open_time", "close_time", "late_time")
        )

    def repairs(self) -> DataFrame:
        """Return the bars ``inserted`` or ``updated`` by late ticks, with their close price before any repair."""
        bars = self.read().filter("late_ticks > 0")
        action = "IF(late_ticks = tick_count, 'inserted', 'updated') AS action"
        return bars.selectExpr(
            *BAR_KEY, action, *(name for name in bars.columns if name not in BAR_KEY)
        )

    def _bars(self, ticks: DataFrame) -> DataFrame:
        time_aggregates = {
            "open_time": "min(event_time)",
            "close_time": "max(event_time)",
        }
        return aggregate_ohlcv(
            ticks, self._width, late_ticks="count_if(is_late)", **time_aggregates
        )
