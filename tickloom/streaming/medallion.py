"""Run the four medallion stages as independent streaming queries, linked only by their tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.aliases import alias_columns
from tickloom.operators.anomalies import IS_PRICE_ANOMALY
from tickloom.schemas import (
    ANOMALY_SCHEMA,
    BAR_SCHEMA,
    INGESTED_TICK_SCHEMA,
    TICK_SCHEMA,
    TOPIC_POSITION_SCHEMA,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.files import Folder
from tickloom.sources.tables import read_table_or_empty, stream_table
from tickloom.streaming import stages
from tickloom.streaming.runner import POLL_INTERVAL, Runner, start_in_order

LAYER_SCHEMAS = {
    "bronze": INGESTED_TICK_SCHEMA,
    "silver": TICK_SCHEMA,
    "bars": BAR_SCHEMA,
    "anomalies": ANOMALY_SCHEMA,
}


@dataclass(frozen=True)
class MedallionPipeline:
    """The bronze, silver, bar and anomaly tables under one directory, and the stages that populate them.

    Attributes:
        root: Base directory, with one subdirectory per table and each stage's checkpoint under ``checkpoints``.
        every: Trigger interval. With ``None``, each stage processes its backlog and stops.
        stored_history: Paths of historical bar tables to include in the volume baselines.
        show_anomalies: Whether to print the first anomalies of each micro-batch.
    """

    spark: SparkSession
    root: str
    settings: Settings = DEFAULTS
    every: timedelta | None = POLL_INTERVAL
    stored_history: Sequence[str] = ()
    show_anomalies: bool = False

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}"

    def read(self, layer: str) -> DataFrame:
        """Read the current rows of a layer in :data:`LAYER_SCHEMAS`."""
        return read_table_or_empty(self.spark, self.path(layer), LAYER_SCHEMAS[layer])

    def start_bronze(self, messages: DataFrame) -> StreamingQuery:
        return stages.start_bronze(
            messages, *self._output("bronze"), keep=TOPIC_POSITION_SCHEMA.names
        )

    def start_silver(self) -> StreamingQuery:
        bronze_df = self._stream("bronze")
        return stages.start_silver(
            bronze_df,
            *self._output("silver"),
            self.settings,
            TOPIC_POSITION_SCHEMA.names,
        )

    def start_bars(self) -> StreamingQuery:
        return stages.start_bars(
            self._stream("silver"), *self._output("bars"), self.settings
        )

    def start_anomalies(self) -> StreamingQuery:
        history_paths = [self.path("bars"), *self.stored_history]
        return stages.start_anomalies(
            self._stream("bars"),
            *self._output("anomalies"),
            history_paths,
            self.settings,
            show=self.show_anomalies,
        )

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        """Start all stages, upstream first. Without a trigger interval, each finishes before the next starts."""
        start_functions = (
            partial(self.start_bronze, messages),
            self.start_silver,
            self.start_bars,
            self.start_anomalies,
        )
        return start_in_order(start_functions, drain=self.every is None)

    def row_counts(self) -> DataFrame:
        """Return per-symbol reconciliation counts for each layer, to detect lost or duplicated rows."""
        metric_names = (
            "bronze_rows",
            "silver_rows",
            "bar_rows",
            "bar_ticks",
            "bar_volume",
            "price_anomalies",
        )
        metrics_df = self.read("bronze").selectExpr("symbol", "1 AS bronze_rows")
        for layer_df in (
            self.read("silver").selectExpr("symbol", "1 AS silver_rows"),
            self.read("bars").selectExpr(
                "symbol",
                "1 bar_rows",
                "tick_count bar_ticks",
                "total_volume bar_volume",
            ),
            self.read("anomalies")
            .filter(IS_PRICE_ANOMALY)
            .selectExpr("symbol", "1 AS price_anomalies"),
        ):
            metrics_df = metrics_df.unionByName(layer_df, allowMissingColumns=True)
        return metrics_df.groupBy("symbol").agg(
            *alias_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in metric_names}
            )
        )

    def _output(self, layer: str) -> tuple[Runner, str]:
        return Runner(self.checkpoint(layer), self.every), self.path(layer)

    def _stream(self, layer: str) -> DataFrame:
        Folder(self.spark, self.path(layer)).create()
        return stream_table(self.spark, self.path(layer), LAYER_SCHEMAS[layer])
