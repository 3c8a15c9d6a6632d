"""Alert throttling and silence detection. Each operator takes the state carried over from earlier batches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    period_index,
    shift_timestamp,
)
from tickloom.operators.anomalies import (
    IS_PRICE_ANOMALY,
    IS_VOLUME_ANOMALY,
    anomaly_type,
)
from tickloom.operators.ordered import (
    BAR_BLOCK_DURATION,
    BLOCK_COL,
    IS_ORIGINAL_COL,
    fold_preceding_blocks,
    assign_overlapping_blocks,
)
from tickloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema

ANOMALY_ALERT_SCHEMA = schema(
    symbol=STRING, window_start=TIMESTAMP, anomaly_type=STRING, suppressed_before=LONG
)

# The epoch minute of a symbol's last alert, and the number of flagged minutes suppressed since then.
COOLDOWN_SCHEMA = schema(symbol=STRING, last_alert=LONG, suppressed=LONG)

SILENCE_ALERT_SCHEMA = schema(
    symbol=STRING, last_time=TIMESTAMP, last_price=DOUBLE, alert_time=TIMESTAMP
)

# One row per symbol and clock minute with at least one tick.
ACTIVE_MINUTE_SCHEMA = schema(
    symbol=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP, last_price=DOUBLE
)

# An epoch minute earlier than any valid timestamp.
_NEVER_ALERTED_SENTINEL = -(2**48)

_EMPTY_ALERTS_SQL = "CAST(array() AS ARRAY<STRUCT<minute BIGINT, anomaly_type STRING, suppressed BIGINT>>)"


def throttle_alerts(
    scored: DataFrame, cooldowns: DataFrame, cooldown_duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """Select as alerts the flagged minutes that come at least ``cooldown_duration`` after the symbol's previous alert.

    Each alert depends on the previous one, but a symbol's history is not processed in a single task. A block's
    final state depends only on which of its first few flagged minutes triggers the first alert, so each block
    precomputes those cases, and a fold over the blocks selects the one that applies.

    Returns one row per symbol and block, for :func:`extract_sent_alerts` and :func:`update_cooldowns`.
    """
    cooldown_minutes = cooldown_duration // MINUTE
    blocks = _collect_flagged_minutes(scored)

    def apply_block(state: Column, block: Column) -> Column:
        eligible_cases = F.filter(
            block["cases"],
            lambda case: case["first_alert"] - state["last_alert"] >= cooldown_minutes,
        )
        all_suppressed = state.withField(
            "suppressed", state["suppressed"] + block["flagged"]
        )
        return F.coalesce(F.get(eligible_cases, 0)["outcome"], all_suppressed)

    outcome_sql = _build_cooldown_fold_sql(
        f"opener.minute - {cooldown_minutes}", "0L", cooldown_minutes, keep_alerts=False
    )
    cases_sql = f"transform(slice(flags, 1, {cooldown_minutes}), opener -> struct(opener.minute first_alert, {outcome_sql} outcome))"
    stored_state = F.expr(
        _state(
            f"nvl(last_alert, {_NEVER_ALERTED_SENTINEL}L)",
            "nvl(suppressed, 0L)",
            _EMPTY_ALERTS_SQL,
        )
    )
    initial_states = (
        blocks.selectExpr(
            "symbol",
            BLOCK_COL,
            f"struct({cases_sql} AS cases, size(flags) AS flagged) AS summary",
        )
        .join(cooldowns, "symbol", "left")
        .withColumn(
            "entry",
            fold_preceding_blocks(
                ["symbol"], F.col("summary"), stored_state, apply_block
            ),
        )
    )
    fold_sql = _build_cooldown_fold_sql(
        "entry.last_alert", "entry.suppressed", cooldown_minutes, keep_alerts=True
    )
    return blocks.join(initial_states, ["symbol", BLOCK_COL]).selectExpr(
        "symbol", f"{fold_sql} AS walk"
    )


def _collect_flagged_minutes(scored: DataFrame) -> DataFrame:
    """Collect the minutes with an anomaly on any exchange into a sorted ``flags`` array per symbol and block."""
    return (
        scored.filter("anomaly_type IS NOT NULL")
        .groupBy("symbol", period_index("window_start", MINUTE).alias("minute"))
        .agg(
            anomaly_type(
                F.expr(f"any({IS_PRICE_ANOMALY})"), F.expr(f"any({IS_VOLUME_ANOMALY})")
            ).alias("anomaly_type")
        )
        .groupBy(
            "symbol",
            F.expr(f"floor(minute / {BAR_BLOCK_DURATION // MINUTE}) AS {BLOCK_COL}"),
        )
        .agg(
            *alias_columns(
                flags="sort_array(collect_list(struct(minute, anomaly_type)))"
            )
        )
    )


def _state(last_alert: str, suppressed: str, alerts: str) -> str:
    return f"struct({last_alert} AS last_alert, {suppressed} AS suppressed, {alerts} AS alerts)"


def _build_cooldown_fold_sql(
    last_alert: str, suppressed: str, cooldown_minutes: int, keep_alerts: bool
) -> str:
    """Build SQL that folds one block's ``flags`` into the cooldown state."""
    alert_sql = "struct(flag.minute AS minute, flag.anomaly_type AS anomaly_type, state.suppressed AS suppressed)"
    sent_state = _state(
        "flag.minute",
        "0L",
        f"array_append(state.alerts, {alert_sql})" if keep_alerts else "state.alerts",
    )
    suppressed_state = _state(
        "state.last_alert", "state.suppressed + 1", "state.alerts"
    )
    merge_sql = f"(state, flag) -> IF(flag.minute - state.last_alert >= {cooldown_minutes}, {sent_state}, {suppressed_state})"
    return f"aggregate(flags, {_state(last_alert, suppressed, _EMPTY_ALERTS_SQL)}, {merge_sql})"


def extract_sent_alerts(throttled: DataFrame) -> DataFrame:
    """Return one row per alert emitted by :func:`throttle_alerts`."""
    return throttled.selectExpr("symbol", "inline(walk.alerts)").selectExpr(
        "symbol",
        f"timestamp_micros(minute * {to_micros(MINUTE)}) AS window_start",
        "anomaly_type",
        "suppressed AS suppressed_before",
    )


def update_cooldowns(throttled: DataFrame, cooldowns: DataFrame) -> DataFrame:
    """Merge the output of :func:`throttle_alerts` into ``cooldowns``, keeping the latest state for each symbol."""
    return (
        throttled.selectExpr("symbol", "walk.last_alert", "walk.suppressed")
        .unionByName(cooldowns)
        .groupBy("symbol")
        .agg(*alias_columns(latest="max(struct(last_alert, suppressed))"))
        .selectExpr("symbol", "latest.*")
    )


def aggregate_active_minutes(
    ticks: DataFrame, previous_minutes: DataFrame
) -> DataFrame:
    """Aggregate ticks to one row per symbol and clock minute, merged with ``previous_minutes``."""
    return (
        ticks.selectExpr(
            "symbol",
            "event_time AS first_time",
            "event_time AS last_time",
            "price AS last_price",
        )
        .unionByName(previous_minutes)
        .groupBy("symbol", period_index("last_time", MINUTE).alias("minute"))
        .agg(
            *alias_columns(
                first_time="min(first_time)",
                last_time="max(last_time)",
                last_price="max_by(last_price, last_time)",
            )
        )
        .drop("minute")
    )


def flag_silences(
    active_minutes: DataFrame,
    allowed_lateness: timedelta,
    silence_threshold: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Flag rows of :func:`aggregate_active_minutes` after which the symbol was inactive while the market kept trading.

    ``is_silence`` is true once the gap is confirmed: some symbol ticked more than ``silence_threshold`` later on the same
    UTC date, and no late-arriving tick can fill the gap. ``is_pending`` is true until the result is final.
    """
    if silence_threshold < MINUTE:
        raise ValueError(
            "Silences shorter than a minute cannot be told from per-minute activity"
        )
    silence_micros = to_micros(silence_threshold)
    lateness_micros = to_micros(allowed_lateness)
    minutes_with_day = active_minutes.withColumns(
        {"day": period_index("last_time", DAY), "last": F.unix_micros("last_time")}
    )
    market_closes = minutes_with_day.groupBy("day").agg(
        *alias_columns(market_close="max(last)")
    )
    next_tick_time = F.lead("first_time").over(
        Window.partitionBy("symbol", BLOCK_COL).orderBy("last")
    )
    return (
        assign_overlapping_blocks(
            minutes_with_day, "first_time", DAY, look_ahead=silence_threshold
        )
        .withColumn("next", F.unix_micros(next_tick_time))
        .filter(IS_ORIGINAL_COL)
        .join(market_closes, "day")
        .withColumns(
            {
                "now": market_closes.selectExpr("max(market_close)").scalar(),
                "alert_time": shift_timestamp("last_time", silence_threshold),
            }
        )
        .selectExpr(
            *ACTIVE_MINUTE_SCHEMA.names,
            "alert_time",
            f"now - last > {silence_micros + lateness_micros}L AS is_settled",
            f"market_close - last > {silence_micros}L AS market_went_on",
            f"now - {lateness_micros}L >= (day + 1) * {to_micros(DAY)}L AS day_is_over",
            f"is_settled AND market_went_on AND (next IS NULL OR next - last > {silence_micros}L) AS is_silence",
            "NOT (is_settled AND (market_went_on OR day_is_over)) AS is_pending",
        )
    )
