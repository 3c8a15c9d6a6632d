"""Volume totals for stored bars before a cutoff time, updated incrementally from each micro-batch."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import timestamp_literal
from tickloom.operators.baselines import aggregate_volume_totals
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    VOLUME_TOTALS_SCHEMA,
    schema,
)
from tickloom.sources.files import Folder
from tickloom.sources.sinks import SnapshotTable
from tickloom.sources.tables import empty_table, read_table

# Partition column of a streaming bar table.
TRADE_DATE = "trade_date"

_BAR_VOLUME_SCHEMA = schema(
    exchange=STRING, window_start=TIMESTAMP, total_volume=LONG, is_streamed=BOOLEAN
)
_STATE_SCHEMA = schema(
    VOLUME_TOTALS_SCHEMA, _BAR_VOLUME_SCHEMA, cutoff=LONG, sources=STRING
)


class VolumeSnapshot(NamedTuple):
    """Per-symbol ``totals`` before a micro-batch, and the ``state`` to commit with that batch."""

    totals: DataFrame
    state: DataFrame


class VolumeHistory:
    """Maintains a ``state`` of totals before the last cutoff, plus the later bars that are not yet aggregated.

    The first bar table in ``paths`` is the streaming source; an incremental update neither lists nor reads it.
    Totals are recomputed from all tables only if the cutoff moves backwards or one of the other tables changes.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str], state_path: str):
        self._spark = spark
        self._paths = paths
        self.state = SnapshotTable(spark, state_path, _STATE_SCHEMA)
        saved_metadata = (
            self.state.read().select("cutoff", "sources").first()
            if self.state.numbers()
            else None
        )
        self._cutoff, self._sources = saved_metadata or (None, None)

    def advance(self, batch_df: DataFrame, cutoff: int) -> VolumeSnapshot:
        """Advance the totals for a micro-batch whose first bar starts at ``cutoff``, in epoch microseconds."""
        source_signatures = repr(
            [(path, Folder(self._spark, path).signature()) for path in self._paths[1:]]
        )
        if source_signatures == self._sources and cutoff >= self._cutoff:
            state_df = self.state.read()
            previous_totals = state_df.filter("bar_count IS NOT NULL")
            buffered_bars = state_df.filter("bar_count IS NULL").select(
                "symbol", *_BAR_VOLUME_SCHEMA.names
            )
            bars = buffered_bars.unionByName(
                _select_bar_volumes(batch_df, is_streamed=True)
            )
        else:
            previous_totals = empty_table(self._spark, VOLUME_TOTALS_SCHEMA)
            source_dfs = (
                _select_bar_volumes(
                    read_table(self._spark, path, BAR_SCHEMA), path == self._paths[0]
                )
                for path in self._paths
            )
            bars = reduce(DataFrame.unionByName, source_dfs)
        self._cutoff, self._sources = cutoff, source_signatures

        is_before_cutoff = F.col("window_start") < timestamp_literal(cutoff)
        totals = aggregate_volume_totals(bars.filter(is_before_cutoff), previous_totals)
        pending_bars = bars.filter(~is_before_cutoff)
        # Deduplicate streamed bars: a full recompute may have read them before they arrived in a micro-batch.
        pending_bars = (
            pending_bars.filter("is_streamed")
            .distinct()
            .unionByName(pending_bars.filter("NOT is_streamed"))
        )
        state_df = totals.unionByName(pending_bars, allowMissingColumns=True)
        return VolumeSnapshot(
            totals,
            state_df.withColumns(
                {
                    "cutoff": F.lit(cutoff).cast("long"),
                    "sources": F.lit(source_signatures),
                }
            ),
        )


def _select_bar_volumes(bars: DataFrame, is_streamed: bool) -> DataFrame:
    return bars.selectExpr(*BAR_KEY, "total_volume", f"{is_streamed} AS is_streamed")
