"""Streaming jobs that append results to a table and keep a small state table across micro-batches.

Their state spans symbols or is partitioned by time, which Spark's per-key state does not support. Results are
committed first and state last, both under the batch id, so a failure between the two causes no duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.clock import timestamp_literal, lateness_cutoff
from tickloom.models import gaussian
from tickloom.models.drift import REVIEW_BARS, TRACKED_MODEL_SCHEMA, review_models
from tickloom.operators import alerts
from tickloom.operators.anomalies import classify_bars
from tickloom.operators.baselines import aggregate_volume_totals, with_running_baseline
from tickloom.operators.cleaning import valid_ticks
from tickloom.schemas import (
    BAR_KEY,
    BOOLEAN,
    DOUBLE,
    INT,
    LANDED_TICK_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    VOLUME_TOTALS_SCHEMA,
    schema,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize
from tickloom.sources.sinks import AppendTable, SnapshotTable, write_batch
from tickloom.streaming.runner import BatchReporter, Runner, cached, make_count_logger

BAR_SCORE = schema(
    symbol=STRING,
    exchange=STRING,
    window_start=TIMESTAMP,
    score=DOUBLE,
    is_outlier=BOOLEAN,
    model_version=INT,
)


def _max_timestamp(table: SnapshotTable, time_col: str) -> int | None:
    """Return the maximum ``time_col`` of a state table in epoch microseconds, or ``None`` if it is empty."""
    return (
        table.read().selectExpr(f"unix_micros(max({time_col}))").first()[0]
        if table.numbers()
        else None
    )


class LateTickRouter:
    """Routes valid ticks to a main table, or to a late-data table if a watermark would have dropped them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        report: BatchReporter = make_count_logger("late ticks"),
        columns: StructType = LANDED_TICK_SCHEMA,
    ):
        self._settings = settings
        self._report = report
        self._timely = AppendTable(spark, f"{path}/timely", columns)
        self._late = AppendTable(
            spark, f"{path}/late", schema(columns, cutoff=TIMESTAMP)
        )
        self._frontier = SnapshotTable(
            spark, f"{path}/frontier", schema(event_time=TIMESTAMP)
        )

    def start(self, bronze: DataFrame, runner: Runner) -> StreamingQuery:
        valid_df = valid_ticks(bronze, self._settings)
        return runner.for_each_delivery(
            valid_df, self._route, [self._timely, self._late, self._frontier]
        )

    def read(self) -> DataFrame:
        """Return the late ticks, each with the ``cutoff`` that it missed."""
        return self._late.read()

    def read_timely(self) -> DataFrame:
        """Return the valid ticks that arrived on time."""
        return self._timely.read()

    def _route(self, ticks: DataFrame, batch_id: int) -> None:
        max_event_time = _max_timestamp(self._frontier, "event_time")
        ticks_with_cutoff = ticks.withColumn(
            "cutoff",
            timestamp_literal(lateness_cutoff(max_event_time, self._settings.lateness)),
        )
        outputs = {
            self._timely: ticks_with_cutoff.filter(
                "cutoff IS NULL OR event_time > cutoff"
            ),
            self._late: ticks_with_cutoff.filter("event_time <= cutoff"),
            self._frontier: ticks.select(
                F.greatest(
                    F.max("event_time"), timestamp_literal(max_event_time)
                ).alias("event_time")
            ),
        }
        self._report(batch_id, write_batch(batch_id, outputs)[self._late])


class SilenceMonitor:
    """Alerts when a symbol stops receiving ticks while the rest of the market is active.

    Other symbols' ticks advance event time, so an alert does not wait for the silent symbol's next tick. The
    state holds roughly the last 15 minutes of activity, with one row per symbol and minute.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._lateness = settings.lateness
        self._alerts = AppendTable(spark, f"{path}/alerts", alerts.SILENCE_ALERT_SCHEMA)
        self._pending = SnapshotTable(
            spark, f"{path}/pending", alerts.ACTIVE_MINUTE_SCHEMA
        )

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        projected_df = ticks.select("symbol", "event_time", "price")
        return runner.for_each_delivery(
            projected_df, self._watch, [self._alerts, self._pending]
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _watch(self, ticks: DataFrame, batch_id: int) -> None:
        cutoff = lateness_cutoff(
            _max_timestamp(self._pending, "last_time"), self._lateness
        )
        on_time_ticks = (
            ticks
            if cutoff is None
            else ticks.filter(F.col("event_time") > timestamp_literal(cutoff))
        )
        active_minutes = alerts.aggregate_active_minutes(
            on_time_ticks, self._pending.read()
        )
        with cached(active_minutes), cached(
            alerts.flag_silences(active_minutes, self._lateness)
        ) as flagged_df:
            outputs = {
                self._alerts: flagged_df.filter("is_silence"),
                self._pending: flagged_df.filter("is_pending"),
            }
            write_batch(batch_id, outputs)


class AnomalyNotifier:
    """Appends anomaly alerts to an outbox table, throttled to at most one per symbol every 15 minutes.

    Bars must arrive in time order, and a minute must not span micro-batches. The state holds one row per symbol
    with its volume totals and cooldown.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self._outbox = AppendTable(spark, f"{path}/outbox", alerts.ANOMALY_ALERT_SCHEMA)
        state_schema = schema(VOLUME_TOTALS_SCHEMA, last_alert=LONG, suppressed=LONG)
        self._symbols = SnapshotTable(spark, f"{path}/symbols", state_schema)

    def start(self, bars: DataFrame, runner: Runner) -> StreamingQuery:
        projected_df = bars.select(
            "symbol", "window_start", "price_change_pct", "total_volume"
        )
        return runner.for_each_delivery(
            projected_df, self._notify, [self._outbox, self._symbols]
        )

    def read(self) -> DataFrame:
        return self._outbox.read()

    def _notify(self, bars: DataFrame, batch_id: int) -> None:
        state = self._symbols.read()
        cooldowns = state.selectExpr(*alerts.COOLDOWN_SCHEMA.names)
        scored_df = classify_bars(with_running_baseline(bars, state), self._settings)
        with cached(alerts.throttle_alerts(scored_df, cooldowns)) as throttled_df:
            updated_state = aggregate_volume_totals(bars, state).join(
                alerts.update_cooldowns(throttled_df, cooldowns), "symbol", "left"
            )
            write_batch(
                batch_id,
                {
                    self._outbox: alerts.extract_sent_alerts(throttled_df),
                    self._symbols: updated_state,
                },
            )


class AdaptiveScorer:
    """Scores bars with per-symbol Gaussian models that are refitted when drift is detected.

    Each micro-batch is scored before it updates the models, and ``model_version`` increases with each refit. A new
    symbol's bars are buffered until there are enough to fit its first model, which then scores them. Buffered bars
    have a null ``score``, ``is_outlier`` and ``model_version``.
    """

    def __init__(self, spark: SparkSession, path: str, review_bars: int = REVIEW_BARS):
        self._review_bars = review_bars
        self._scores = AppendTable(spark, f"{path}/scores", BAR_SCORE)
        self._waiting = SnapshotTable(
            spark, f"{path}/waiting", gaussian.BAR_FEATURES_SCHEMA
        )
        self._models = SnapshotTable(spark, f"{path}/models", TRACKED_MODEL_SCHEMA)

    def start(self, bars: DataFrame, runner: Runner) -> StreamingQuery:
        outputs = [self._scores, self._waiting, self._models]
        return runner.for_each_delivery(
            gaussian.with_features(bars), self._score, outputs
        )

    def read(self) -> DataFrame:
        return self._scores.read().unionByName(
            self._waiting.read().select(*BAR_KEY), allowMissingColumns=True
        )

    def _score(self, features: DataFrame, batch_id: int) -> None:
        # The models are committed last, so their version identifies the last fully committed micro-batch.
        version = self._models.next_number() - 1
        models = self._models.read(version)
        scored_df = gaussian.score(features, models)
        updated_models = materialize(
            review_models(models, scored_df, self._review_bars)
        )
        unscored_df = scored_df.filter("model_version IS NULL").select(
            *features.columns
        )
        rescored_df = gaussian.score(
            unscored_df.unionByName(self._waiting.read(version)), updated_models
        )
        outputs = {
            self._scores: scored_df.unionByName(rescored_df).filter(
                "model_version IS NOT NULL"
            ),
            self._waiting: rescored_df.filter("model_version IS NULL"),
            self._models: updated_models,
        }
        write_batch(batch_id, outputs)
