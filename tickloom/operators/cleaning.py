"""Bronze-to-silver cleaning: validate ticks, then deduplicate them."""

import math
import operator
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, to_interval_string, to_micros, shift_timestamp
from tickloom.functions.numbers import is_valid_price
from tickloom.schemas import LONG, TICK_SCHEMA, TICK_KEY, TIMESTAMP, schema
from tickloom.settings import DEFAULTS, Settings

ARRIVAL_ORDER = ("arrival_no",)

CORRECTED_TICK_SCHEMA = schema(TICK_SCHEMA, arrival_no=LONG, first_arrival_no=LONG)

# Spark's watermark starts at the epoch and would drop all rows up to it, so streaming event times are shifted forward.
_MIN_EVENT_TIME_SHIFT = 5000 * 365 * DAY


def build_validation_rules(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each rejection reason to a non-nullable predicate that is true when a tick passes that check."""
    has_valid_price = (
        is_valid_price("price") if settings.finite_prices else F.expr("price > 0")
    )
    return {
        "missing_event_id": F.expr("event_id IS NOT NULL"),
        "missing_symbol": F.expr("symbol IS NOT NULL"),
        "missing_event_time": F.expr("event_time IS NOT NULL"),
        "bad_price": F.expr("price IS NOT NULL") & has_valid_price,
        "bad_volume": F.expr("volume IS NOT NULL AND volume >= 0"),
    }


def is_valid(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate that is true when a tick passes all validation rules."""
    return reduce(operator.and_, build_validation_rules(settings).values())


def valid_ticks(ticks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ticks that pass validation. Empty strings, zero volume and a null exchange or source are allowed."""
    return ticks.filter(is_valid(settings))


def get_rejected_ticks(ticks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ticks that :func:`valid_ticks` drops, with every failed rule listed in ``reasons``."""
    reasons = [
        F.when(~predicate, reason)
        for reason, predicate in build_validation_rules(settings).items()
    ]
    return ticks.filter(~is_valid(settings)).withColumn(
        "reasons", F.concat_ws(",", *reasons)
    )


def with_shifted_watermark(
    df: DataFrame, settings: Settings = DEFAULTS, time_col: str = "event_time"
) -> DataFrame:
    """Set a watermark, shared by all symbols, on a streaming DataFrame. Batch DataFrames are returned unchanged.

    ``time_col`` is shifted forward by a whole number of days and of bar widths, so that no row in the first micro-batch
    is late, even if it predates 1970. :func:`in_real_time` reverses the shift on the results.
    """
    if not df.isStreaming:
        return df
    return df.withColumn(
        time_col, shift_timestamp(time_col, _compute_event_time_shift(settings))
    ).withWatermark(time_col, to_interval_string(settings.lateness))


def in_real_time(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Reverse the :func:`with_shifted_watermark` shift on all timestamp columns of streaming results."""
    time_cols = [
        field.name
        for field in results.schema
        if field.dataType == TIMESTAMP and results.isStreaming
    ]
    return results.withColumns(
        {
            name: shift_timestamp(name, -_compute_event_time_shift(settings))
            for name in time_cols
        }
    )


def get_unshifted_micros(
    df: DataFrame, time_col: str, settings: Settings = DEFAULTS
) -> Column:
    """Return ``time_col`` in epoch microseconds, as it was before :func:`with_shifted_watermark` shifted it."""
    return F.unix_micros(
        shift_timestamp(time_col, -_compute_event_time_shift(settings))
        if df.isStreaming
        else time_col
    )


def _compute_event_time_shift(settings: Settings) -> timedelta:
    period = timedelta(
        microseconds=math.lcm(to_micros(DAY), to_micros(settings.bar_width))
    )
    return math.ceil(_MIN_EVENT_TIME_SHIFT / period) * period


def deduplicate_by_arrival(
    ticks: DataFrame,
    arrival_cols: Sequence[str] = ARRIVAL_ORDER,
    keys: Sequence[str] = TICK_KEY,
) -> DataFrame:
    """Keep the first tick per key, ordered by ``arrival_cols``; ``dropDuplicates`` would keep an arbitrary one."""
    non_key_cols = [name for name in ticks.columns if name not in keys]
    first_row = F.min_by(F.struct(*non_key_cols), F.struct(*arrival_cols)).alias(
        "_first"
    )
    # Aggregating whole rows requires a sort, which is much cheaper with the nearly unique event time as the first key.
    deduplicated = ticks.groupBy(
        *sorted(keys, key=lambda name: name != "event_time")
    ).agg(first_row)
    return deduplicated.selectExpr(
        *(name if name in keys else f"_first.{name}" for name in ticks.columns)
    )


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch of a stream, without a shuffle or any state.

    In batch mode, ``dropDuplicates`` already does this. In streaming mode it sends all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from deduplicated.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df


def clean_ticks(
    ticks: DataFrame,
    settings: Settings = DEFAULTS,
    arrival_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Build silver ticks from bronze by keeping the first valid tick per symbol and event time.

    Validation runs first, so an invalid tick cannot displace a valid one during deduplication or make
    valid ticks late through an outlier timestamp.
    """
    valid_df = valid_ticks(ticks, settings).selectExpr(
        *dict.fromkeys([*TICK_SCHEMA.names, *arrival_cols])
    )
    return deduplicate_by_arrival(valid_df, arrival_cols).selectExpr(*TICK_SCHEMA.names)


def last_arrivals(ticks: DataFrame) -> DataFrame:
    """Keep the latest arrival per symbol, exchange and event time, with the minimum ``first_arrival_no``.

    Duplicate input rows do not affect the result.
    """
    return (
        ticks.groupBy("event_time", "symbol", "exchange")
        .agg(
            F.expr("max(struct(arrival_no, event_id, price, volume, source)) AS last"),
            F.expr("min(first_arrival_no) AS first_arrival_no"),
        )
        .selectExpr("*", "last.*")
        .selectExpr(*CORRECTED_TICK_SCHEMA.names)
    )
