"""Tables that are maintained incrementally by merging in each micro-batch of a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import HOUR, to_micros, period_index, utc_date
from tickloom.operators.activity import PRICE_BOARD_SCHEMA, update_price_board
from tickloom.operators.bars import OHLCV_SCHEMA, aggregate_ohlcv
from tickloom.operators.baselines import aggregate_volume_totals, with_avg_volume
from tickloom.operators.cleaning import (
    CORRECTED_TICK_SCHEMA,
    in_real_time,
    last_arrivals,
    valid_ticks,
    with_shifted_watermark,
)
from tickloom.operators.quotes import QUOTE_VERSION_SCHEMA, merge_quote_versions
from tickloom.operators.sketches import (
    SYMBOL_COUNTER_SCHEMA,
    hot_symbols,
    merge_symbol_counters,
)
from tickloom.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    TIMESTAMP,
    VOLUME_TOTALS_SCHEMA,
    schema,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.sinks import (
    AppendTable,
    Partitioning,
    SnapshotTable,
    UpsertTable,
    latest_by,
    upsert_rows,
    write_batch,
)
from tickloom.streaming.runner import Runner, cached


class CorrectedTicks:
    """Valid ticks keyed by symbol, exchange and event time, where a later arrival corrects an earlier one.

    There is no lateness limit. Each micro-batch writes only its own ticks and reads no stored ones.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        hourly_partitioning = Partitioning(
            "event_hour", period_index("event_time", HOUR)
        )
        self._table = UpsertTable(
            spark, path, CORRECTED_TICK_SCHEMA, hourly_partitioning, last_arrivals
        )

    def apply(self, bronze: DataFrame) -> None:
        """Upsert one micro-batch. The operation is idempotent and independent of batch order."""
        ticks = valid_ticks(bronze, self._settings).withColumn(
            "first_arrival_no", F.col("arrival_no")
        )
        self._table.upsert(last_arrivals(ticks))

    def start(self, bronze: DataFrame, runner: Runner) -> StreamingQuery:
        return runner.merge_each_delivery(bronze, self.apply)

    def read(self) -> DataFrame:
        return self._table.read()


class QuoteRevisions:
    """The full version history of each vendor quote. Quotes must arrive in fetch order."""

    def __init__(self, spark: SparkSession, path: str):
        daily_partitioning = Partitioning("quote_date", utc_date("bar_time"))
        self._table = UpsertTable(
            spark,
            path,
            QUOTE_VERSION_SCHEMA,
            daily_partitioning,
            latest_by("ticker", "bar_time", "version_no"),
        )

    def apply(self, fetched_quotes: DataFrame) -> None:
        """Upsert one micro-batch, closing the versions that it supersedes. The operation is idempotent."""
        self._table.upsert(
            merge_quote_versions(
                self._table.matching(fetched_quotes, ["ticker", "bar_time"]),
                fetched_quotes,
            )
        )

    def start(self, fetched_quotes: DataFrame, runner: Runner) -> StreamingQuery:
        return runner.merge_each_delivery(fetched_quotes, self.apply)

    def read(self) -> DataFrame:
        return self._table.read()


class PriceBoard:
    """One row per listing with its latest price and the statistics for its most recent date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, PRICE_BOARD_SCHEMA)

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.replace(
                update_price_board(self._table.read(), batch_df), batch_id
            )

        return runner.for_each_delivery(ticks, upsert_batch, [self._table])

    def read(self) -> DataFrame:
        return self._table.read().drop("open_time")


class LiveBars:
    """Bars that are stored while their window is open, and marked final once the allowed lateness has passed.

    Each micro-batch rewrites only the open bars. Final bars are appended to a separate table.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self._final = AppendTable(spark, f"{path}/final", OHLCV_SCHEMA)
        self._forming = SnapshotTable(
            spark, f"{path}/forming", schema(OHLCV_SCHEMA, last_time=TIMESTAMP)
        )

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        watermarked_ticks = with_shifted_watermark(ticks, self._settings)
        updated_bars = in_real_time(
            aggregate_ohlcv(
                watermarked_ticks, self._settings.bar_width, last_time="max(event_time)"
            ),
            self._settings,
        )
        return runner.for_each_delivery(
            updated_bars, self._upsert, [self._final, self._forming], mode="update"
        )

    def read(self) -> DataFrame:
        open_bars = self._forming.read().selectExpr(
            *OHLCV_SCHEMA.names, "false AS is_final"
        )
        return (
            self._final.read()
            .selectExpr("*", "true AS is_final")
            .unionByName(open_bars)
        )

    def _upsert(self, updated_bars: DataFrame, batch_id: int) -> None:
        open_bars = self._forming.read()
        with cached(updated_bars):
            if not updated_bars.count():
                return
            # Spark drops late data using the previous micro-batch's watermark, so it may still update a final bar.
            bars = upsert_rows(
                open_bars, updated_bars.filter(~self._closed_by(open_bars)), BAR_KEY
            )
            is_final = self._closed_by(bars)
            write_batch(
                batch_id,
                {
                    self._final: bars.filter(is_final),
                    self._forming: bars.filter(~is_final),
                },
            )

    def _closed_by(self, bars: DataFrame) -> Column:
        """Return a predicate for whether a bar is final, given the latest tick time in ``bars``."""
        max_event_time = bars.selectExpr("unix_micros(max(last_time))").first()[0]
        open_duration_micros = to_micros(
            self._settings.bar_width + self._settings.lateness
        )
        return (
            F.lit(False)
            if max_event_time is None
            else F.unix_micros("window_start") <= max_event_time - open_duration_micros
        )


class BaselineSnapshots:
    """Each symbol's volume baseline after every micro-batch, computed from the previous snapshot and the new bars."""

    def __init__(self, spark: SparkSession, path: str):
        snapshot_schema = schema(
            schema(snapshot_date=DATE), VOLUME_TOTALS_SCHEMA, avg_volume=DOUBLE
        )
        self._table = AppendTable(spark, path, snapshot_schema)

    def start(self, bars: DataFrame, runner: Runner) -> StreamingQuery:
        def append_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            snapshot_date = batch_df.select(utc_date("max(window_start)")).first()[0]
            if snapshot_date is not None:
                totals = with_avg_volume(
                    aggregate_volume_totals(batch_df, self._table.read_delivery())
                )
                self._table.append(
                    totals.withColumn("snapshot_date", F.lit(snapshot_date)), batch_id
                )

        return runner.for_each_delivery(bars, append_snapshot, [self._table])

    def read(self) -> DataFrame:
        return self._table.read()


class HotSymbols:
    """The most frequent symbols (heavy hitters) in a tick stream, estimated with a fixed number of counters."""

    def __init__(self, spark: SparkSession, path: str):
        self._counters = SnapshotTable(spark, path, SYMBOL_COUNTER_SCHEMA)

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        def update_counters(batch_df: DataFrame, batch_id: int) -> None:
            self._counters.replace(
                merge_symbol_counters(self._counters.read(), batch_df), batch_id
            )

        return runner.for_each_delivery(
            ticks.select("symbol"), update_counters, [self._counters]
        )

    def read(self) -> DataFrame:
        return hot_symbols(self._counters.read())
