"""Audit the raw feed for data lost to validation, deduplication, late arrival and topic offset gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import HOUR, MINUTE, to_micros, period_index, utc_date
from tickloom.functions.symbols import normalize_symbol
from tickloom.operators.cleaning import deduplicate_by_arrival, is_valid, valid_ticks
from tickloom.operators.joins import lookup_side
from tickloom.operators.ordered import with_running_totals
from tickloom.schemas import LISTING_KEY, TICK_KEY

ALLOWED_LATENESS_MINUTES = (1, 2, 5, 10, 30, 60)

# Offsets are pre-aggregated in buckets of 2^26, each holding at most about a million 64-bit bitmap words.
OFFSET_BUCKET_BITS = 26


def compute_daily_feed_quality(bronze: DataFrame) -> DataFrame:
    """Count received, invalid, duplicate and retained rows per ingest date and source."""
    group_cols = ("ingest_date", "source")
    dated_df = bronze.withColumn("ingest_date", utc_date("ingested_at"))
    received_df = dated_df.select(
        *group_cols, F.lit(1).alias("received"), (~is_valid()).alias("is_invalid")
    )
    deduplicated_df = deduplicate_by_arrival(
        valid_ticks(dated_df).selectExpr(*TICK_KEY, "arrival_no", *group_cols, "volume")
    )
    return (
        received_df.unionByName(
            deduplicated_df.selectExpr(*group_cols, "volume"), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                received_rows="count(received)",
                invalid_rows="count_if(is_invalid)",
                duplicate_rows="count(received) - count_if(is_invalid) - count(volume)",
                kept_rows="count(volume)",
                kept_volume="coalesce(sum(volume), 0)",
                kept_share="count(volume) / count(received)",
            )
        )
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Find each symbol and event time whose valid ticks differ in exchange, price or volume."""
    versions = (
        valid_ticks(bronze)
        .groupBy(*TICK_KEY, "exchange", "price", "volume")
        .agg(*alias_columns(sent="count(*)", first_arrival="min(arrival_no)"))
    )
    agg_exprs = alias_columns(
        copies="sum(sent)",
        versions="count(*)",
        exchanges="count(DISTINCT exchange) + max(int(exchange IS NULL))",
        kept_price="min_by(price, first_arrival)",
        min_price="min(price)",
        max_price="max(price)",
        dropped_volume="sum(volume * sent) - min_by(volume, first_arrival)",
    )
    return versions.groupBy(*TICK_KEY).agg(*agg_exprs).filter("versions > 1")


def with_event_time_lag(ticks: DataFrame) -> DataFrame:
    """Add ``lag_micros``: how far a tick lags the maximum event time of earlier ingestion batches."""
    ingest_batches = ticks.groupBy("ingested_at").agg(
        *alias_columns(newest="max(unix_micros(event_time))")
    )
    high_watermarks = with_running_totals(
        ingest_batches,
        keys=[],
        block=period_index("ingested_at", HOUR),
        position=F.unix_micros("ingested_at"),
        totals={"frontier": (F.max, F.col("newest"))},
        behind=1,
    )
    return ticks.join(lookup_side(high_watermarks), "ingested_at").selectExpr(
        *ticks.columns, "frontier - unix_micros(event_time) AS lag_micros"
    )


def compute_late_data_loss(
    bronze: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """For each allowed lateness, compute the valid ticks and volume that would be dropped and the bars affected."""
    valid_df = valid_ticks(bronze)
    micros_per_minute = to_micros(MINUTE)
    late_bars = (
        with_event_time_lag(valid_df)
        .filter(f"lag_micros >= {min(lateness_minutes) * micros_per_minute}L")
        .withColumn("allowance_minutes", F.explode(F.lit(list(lateness_minutes))))
        .filter(f"lag_micros >= allowance_minutes * {micros_per_minute}L")
        .groupBy(
            "allowance_minutes",
            *LISTING_KEY,
            period_index("event_time", MINUTE).alias("minute"),
        )
        .agg(*alias_columns(ticks="count(*)", volume="sum(volume)"))
    )
    totals_by_lateness = valid_df.selectExpr("count(*) AS valid_ticks").withColumn(
        "allowance_minutes", F.explode(F.lit(list(lateness_minutes)))
    )
    return (
        late_bars.unionByName(totals_by_lateness, allowMissingColumns=True)
        .groupBy("allowance_minutes")
        .agg(
            *alias_columns(
                late_ticks="coalesce(sum(ticks), 0)",
                late_volume="coalesce(sum(volume), 0)",
                affected_bars="count(ticks)",
                late_share="coalesce(try_divide(sum(ticks), max(valid_ticks)), 0)",
            )
        )
    )


def audit_offsets(
    messages: DataFrame, stretch_bits: int = OFFSET_BUCKET_BITS
) -> DataFrame:
    """Report missing offsets, redelivered messages and load share per topic partition.

    A topic has few partitions, so sorting a whole partition would not scale. Offsets are packed into 64-bit
    bitmap words before the shuffle, then merged by offset bucket (``stretch``) and finally by partition.
    """
    bitmap_words = (
        messages.groupBy("partition_no", F.expr("offset_no & -64 AS base"))
        .agg(
            *alias_columns(
                bits="bit_or(shiftleft(1L, int(offset_no & 63)))", deliveries="count(*)"
            )
        )
        .selectExpr("*", "reverse(bin(bits)) AS present")
        .selectExpr("*", "regexp_extract_all(present, '1(0+)') AS holes")
        .selectExpr(
            "partition_no",
            "deliveries",
            "bit_count(bits) AS messages",
            "base + (instr(present, '1') - 1) AS first_offset",
            "base + (length(present) - 1) AS last_offset",
            "size(holes) AS gaps",
            "coalesce(length(array_max(holes)), 0) AS longest_gap",
            f"shiftright(base, {stretch_bits}) AS stretch",
        )
    )
    partition_stats = _merge_offset_spans(
        _merge_offset_spans(bitmap_words, ["partition_no", "stretch"]), ["partition_no"]
    )
    return partition_stats.withColumn(
        "all_messages", partition_stats.selectExpr("sum(messages)").scalar()
    ).selectExpr(
        "partition_no",
        "messages",
        "deliveries - messages AS redelivered",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset - (messages - 1) AS missing_offsets",
        "longest_gap",
        "messages / all_messages AS load_share",
    )


def _merge_offset_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        spans.withColumn("previous_last", previous_last_offset)
        .selectExpr("*", "coalesce(first_offset - previous_last - 1, 0) AS gap_before")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                deliveries="sum(deliveries)",
                messages="sum(messages)",
                first_offset="min(first_offset)",
                last_offset="max(last_offset)",
                gaps="sum(gaps) + count_if(gap_before > 0)",
                longest_gap="max(greatest(longest_gap, gap_before))",
            )
        )
    )


def find_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Find symbols with multiple spellings, with each variant's share of ticks and the most frequent spelling."""
    spellings = (
        bronze.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(*alias_columns(tick_count="count(*)"))
        .withColumn("canonical", normalize_symbol("symbol"))
    )
    canonical_window = Window.partitionBy("canonical")
    return (
        spellings.withColumns(
            {
                "main": F.min(F.struct(-F.col("tick_count"), "symbol")).over(
                    canonical_window
                ),
                "form_ticks": F.sum("tick_count").over(canonical_window),
            }
        )
        .filter("form_ticks > tick_count")
        .selectExpr(
            "symbol",
            "canonical",
            "main.symbol AS main_spelling",
            "tick_count",
            "tick_count / form_ticks AS tick_share",
        )
    )
