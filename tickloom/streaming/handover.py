"""Backfill silver and bars from bronze in batch, then cut over to streaming mid-session.

The backfill is stored under negative batch IDs, so each layer remains a single table. Ticks for bars that are still
open at the cutover go into a separate batch, which is the only backfilled data that the bar stream reads.
"""

from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    DAY,
    SECOND,
    timestamp_literal,
    to_micros,
    period_start,
)
from tickloom.operators.bars import build_gold_bars
from tickloom.operators.cleaning import (
    clean_ticks,
    in_real_time,
    valid_ticks,
    with_shifted_watermark,
)
from tickloom.schemas import BAR_SCHEMA, LANDED_TICK_SCHEMA, LONG, TICK_SCHEMA, schema
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.sinks import AppendTable
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.runner import POLL_INTERVAL, Runner, start_in_order
from tickloom.streaming.stages import DeduplicationState, cutoff_after, start_silver

_CLOSED_HISTORY, _OPEN_HISTORY = -2, -1


@dataclass(frozen=True)
class BatchToStreamCutover:
    """Populates the ``silver`` and ``bars`` tables under ``root`` from the bronze table at ``bronze``.

    Attributes:
        at: Cutover time in epoch microseconds. Rows ingested at or before it are backfilled.
        every: Trigger interval. With ``None``, each stream processes its backlog and stops.
    """

    spark: SparkSession
    bronze: str
    root: str
    at: int
    settings: Settings = DEFAULTS
    every: timedelta | None = POLL_INTERVAL

    @property
    def silver(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/silver", TICK_SCHEMA)

    @property
    def bars(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/bars", schema(BAR_SCHEMA, backfilled_ticks=LONG)
        )

    def start(self) -> list[StreamingQuery]:
        """Complete any outstanding backfill, then start or resume both streams."""
        self._backfill()
        return start_in_order(
            [self._start_silver, self._start_bars], drain=self.every is None
        )

    def _backfill(self) -> None:
        dedup_state = DeduplicationState(
            self.spark, self._runner("silver").checkpoint, self.settings
        )
        if dedup_state.cutoff is not None:
            return
        history_df = read_table(self.spark, self.bronze, LANDED_TICK_SCHEMA).filter(
            F.col("ingested_at") <= timestamp_literal(self.at)
        )
        cutoff = cutoff_after(valid_ticks(history_df, self.settings), self.settings)
        if cutoff is None:
            return
        is_closed = F.col("event_time") < timestamp_literal(
            cutoff - cutoff % to_micros(self.settings.bar_width)
        )
        self.silver.append(
            clean_ticks(history_df.filter(is_closed), self.settings), _CLOSED_HISTORY
        )
        self.silver.append(
            clean_ticks(history_df.filter(~is_closed), self.settings), _OPEN_HISTORY
        )
        closed_bar_ticks = self.silver.read_delivery(_CLOSED_HISTORY)
        self.bars.append(
            build_gold_bars(
                closed_bar_ticks, self.settings.bar_width, backfilled_ticks="count(*)"
            ),
            _CLOSED_HISTORY,
        )
        dedup_state.remember(self.silver.read_delivery(_OPEN_HISTORY), _OPEN_HISTORY)

    def _start_silver(self) -> StreamingQuery:
        post_cutover_ticks = stream_table(
            self.spark, self.bronze, LANDED_TICK_SCHEMA
        ).filter(F.col("ingested_at") > timestamp_literal(self.at))
        return start_silver(
            post_cutover_ticks,
            self._runner("silver"),
            self.silver.root.path,
            self.settings,
        )

    def _start_bars(self) -> StreamingQuery:
        self.silver.root.create()
        ticks = self.spark.readStream.schema(
            schema(TICK_SCHEMA, batch_id=LONG)
        ).parquet(self.silver.root.path)
        watermarked_ticks = with_shifted_watermark(
            ticks.filter(F.col("batch_id") >= _OPEN_HISTORY), self.settings
        )
        bars = build_gold_bars(
            watermarked_ticks,
            self.settings.bar_width,
            backfilled_ticks="count_if(batch_id < 0)",
        )
        return self._runner("bars").for_each_delivery(
            in_real_time(bars, self.settings), self.bars.append, [self.bars]
        )

    def _runner(self, layer: str) -> Runner:
        return Runner(f"{self.root}/checkpoints/{layer}", self.every)


def median_ingestion_time(bronze_df: DataFrame) -> int:
    """Return the earliest time by which half of all rows were ingested, in epoch microseconds, or 0 if empty.

    The search narrows by day, second and microsecond, so the number of counts collected to the driver is bounded by
    the number of time buckets.
    """
    median_micros, target_rank = 0, bronze_df.count() / 2
    for period in (DAY, SECOND, timedelta(microseconds=1)) if target_rank else ():
        bucket_counts = sorted(
            bronze_df.groupBy(F.unix_micros(period_start("ingested_at", period)))
            .count()
            .collect()
        )
        running_totals = accumulate(count for _, count in bucket_counts)
        median_micros, target_rank = next(
            (bucket_start, target_rank - total + count)
            for (bucket_start, count), total in zip(bucket_counts, running_totals)
            if total >= target_rank
        )
        bronze_df = bronze_df.filter(
            F.col("ingested_at").between(
                timestamp_literal(median_micros),
                timestamp_literal(median_micros + to_micros(period) - 1),
            )
        )
    return median_micros
