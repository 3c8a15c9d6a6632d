"""The four streaming stages from topic messages to anomalies: bronze, silver, gold bars and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import timestamp_literal, lateness_cutoff, utc_date
from tickloom.operators.anomalies import flagged, score_batch
from tickloom.operators.bars import build_gold_bars
from tickloom.operators.cleaning import (
    ARRIVAL_ORDER,
    clean_ticks,
    in_real_time,
    valid_ticks,
    with_shifted_watermark,
)
from tickloom.operators.codec import decode_ticks
from tickloom.schemas import (
    ANOMALY_SCHEMA,
    STRING,
    TICK_SCHEMA,
    TICK_KEY,
    TIMESTAMP,
    schema,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import observed
from tickloom.sources.sinks import AppendTable, SnapshotTable, write_batch
from tickloom.sources.tables import preview
from tickloom.streaming.history import TRADE_DATE, VolumeHistory
from tickloom.streaming.runner import BatchReporter, Runner, make_count_logger

_NEWEST = "unix_micros(max(event_time))"


def start_bronze(
    messages: DataFrame, runner: Runner, path: str, keep: Sequence[str] = ()
) -> StreamingQuery:
    """Append one decoded tick per message, including malformed ones, passing through the ``keep`` columns."""
    return runner.append(decode_ticks(messages, keep), path)


def cutoff_after(ticks: DataFrame, settings: Settings) -> int | None:
    """Return the cutoff implied by ``ticks``, in epoch microseconds. Subsequent ticks at or before it are late."""
    return lateness_cutoff(ticks.selectExpr(_NEWEST).first()[0], settings.lateness)


class DeduplicationState:
    """The silver stage's only state: the keys of its ticks within the allowed lateness."""

    def __init__(self, spark: SparkSession, checkpoint: str, settings: Settings):
        self._settings = settings
        self.table = SnapshotTable(
            spark,
            f"{checkpoint}/recent_keys",
            schema(symbol=STRING, event_time=TIMESTAMP),
        )
        self.cutoff = (
            cutoff_after(self.table.read(), settings) if self.table.numbers() else None
        )

    def admit(self, ticks: DataFrame) -> DataFrame:
        """Filter out late ticks and ticks whose key has already been seen."""
        if self.cutoff is None:
            return ticks
        on_time_ticks = ticks.filter(
            F.col("event_time") > timestamp_literal(self.cutoff)
        )
        return on_time_ticks.join(
            self.table.read(), ["event_time", "symbol"], "left_anti"
        )

    def remember(
        self, ticks: DataFrame, batch_id: int, newest: int | None = None
    ) -> None:
        """Add a micro-batch's tick keys to the state, advance the cutoff and evict expired keys.

        Pass the ticks' maximum event time as ``newest``, in epoch microseconds, to avoid an extra scan.
        """
        keys = self.table.read().unionByName(ticks.select(*TICK_KEY))
        if newest is None:
            self.cutoff = cutoff_after(keys, self._settings)
        else:
            cutoff = lateness_cutoff(newest, self._settings.lateness)
            self.cutoff = cutoff if self.cutoff is None else max(self.cutoff, cutoff)
        self.table.replace(
            keys.filter(F.col("event_time") >= timestamp_literal(self.cutoff)), batch_id
        )


def start_silver(
    bronze: DataFrame,
    runner: Runner,
    path: str,
    settings: Settings = DEFAULTS,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> StreamingQuery:
    """Deduplicate valid ticks by symbol and event time, appending the first arrival immediately.

    Ticks that exceed the allowed lateness are dropped. The state therefore holds only the keys within that
    window, regardless of micro-batch size.
    """
    silver = AppendTable(bronze.sparkSession, path, TICK_SCHEMA)
    dedup_state = DeduplicationState(bronze.sparkSession, runner.checkpoint, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ticks, observation = observed(
            dedup_state.admit(clean_ticks(batch_df, settings, arrival)),
            newest=F.expr(_NEWEST),
        )
        if silver.append(ticks, batch_id):
            dedup_state.remember(
                silver.read_delivery(batch_id), batch_id, observation.get["newest"]
            )
        elif silver.has(batch_id):
            # A previous attempt wrote the ticks but failed before saving their keys.
            dedup_state.remember(silver.read_delivery(batch_id), batch_id)

    projected_df = valid_ticks(bronze, settings).selectExpr(
        *dict.fromkeys([*TICK_SCHEMA.names, *arrival])
    )
    return runner.for_each_delivery(
        projected_df, process_batch, [silver, dedup_state.table]
    )


def start_bars(
    silver: DataFrame, runner: Runner, path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append each bar to a date-partitioned table once the watermark closes its window."""
    bars = in_real_time(
        build_gold_bars(with_shifted_watermark(silver, settings), settings.bar_width),
        settings,
    )
    return runner.append(
        bars.withColumn(TRADE_DATE, utc_date("window_start")), path, [TRADE_DATE]
    )


def start_anomalies(
    bars: DataFrame,
    runner: Runner,
    path: str,
    history_paths: Sequence[str],
    settings: Settings = DEFAULTS,
    report: BatchReporter = make_count_logger("anomalies"),
    show: bool = False,
) -> StreamingQuery:
    """Score each micro-batch against the stored bars that start before its earliest bar, and append the anomalies.

    ``history_paths`` lists the bar tables that make up the history, with the streamed table first. With
    ``show``, also print a preview of each micro-batch's anomalies.
    """
    anomalies = AppendTable(bars.sparkSession, path, ANOMALY_SCHEMA)
    history = VolumeHistory(
        bars.sparkSession, history_paths, f"{runner.checkpoint}/volume_history"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cutoff = batch_df.selectExpr("unix_micros(min(window_start))").first()[0]
        if cutoff is None:
            return
        volumes = history.advance(batch_df, cutoff)
        scored_df = score_batch(batch_df, volumes.totals, settings)
        anomaly_count = write_batch(
            batch_id, {anomalies: flagged(scored_df), history.state: volumes.state}
        )[anomalies]
        report(batch_id, anomaly_count)
        if show and anomaly_count:
            preview(
                anomalies.read_delivery(batch_id), f"Anomalies of delivery {batch_id}"
            )

    return runner.for_each_delivery(bars, process_batch, [anomalies, history.state])
