"""DuckDB SQL fragments shared across query definitions."""

TICK_COLUMNS = "event_id, symbol, exchange, price, volume, event_time, source"

IS_VALID = """coalesce(event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL
                       AND isfinite(price) AND price > 0 AND volume >= 0, false)"""

LISTING_ORDER = "symbol, exchange NULLS FIRST"
BY_LISTING = "PARTITION BY symbol, exchange ORDER BY window_start"


def round_sql(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double's decimal representation, with ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::VARCHAR::DOUBLE"


def rounded_mean_sql(expr: str, decimals: int) -> str:
    """Return SQL that rounds the exact mean of ``expr``, with ties away from zero."""
    return round_sql(f"round(avg({expr}::DECIMAL(38, 12)), 9)", decimals)


def deduplicated_ticks_sql(ticks: str, arrival_order: str = "arrival_no") -> str:
    """Return SQL that deduplicates valid ticks by symbol and event time, keeping the first to arrive."""
    return f"""(SELECT * FROM {ticks} WHERE {IS_VALID}
                QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY {arrival_order}) = 1)"""


def minute_bars_sql(ticks: str) -> str:
    """Return SQL that aggregates ticks into one-minute bars."""
    return f"""(
    SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           arg_min(price, event_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, event_time) AS close_price, {rounded_mean_sql("price", 4)} AS avg_price,
           {round_sql("close_price - open_price", 4)} AS price_change,
           {round_sql("(close_price - open_price) / open_price * 100", 4)} AS price_change_pct,
           sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
    FROM {ticks} GROUP BY symbol, exchange, window_start)"""


def closed_bars_sql(ticks: str) -> str:
    """Return SQL for the one-minute bars closed by the watermark (latest event time minus ten minutes)."""
    return f"""(SELECT * FROM {minute_bars_sql(ticks)}
                WHERE window_end <= (SELECT max(event_time) FROM {ticks}) - INTERVAL 10 MINUTE)"""


def classified_bars_sql(bars: str) -> str:
    """Return SQL that adds the volume ratio, anomaly flags and anomaly type. Requires an ``avg_volume`` column."""
    return f"""(
    SELECT *, CASE WHEN avg_volume > 0 THEN total_volume / avg_volume ELSE 0 END AS volume_ratio,
           abs(price_change_pct) >= 1 AS is_price, volume_ratio >= 3 AS is_volume,
           CASE WHEN is_price AND is_volume THEN 'PRICE_AND_VOLUME'
                WHEN is_price THEN 'PRICE' WHEN is_volume THEN 'VOLUME' END AS anomaly_type
    FROM {bars})"""


def scored_history_sql(bars: str) -> str:
    """Return SQL that classifies each bar, using its symbol's mean volume over earlier minutes as the baseline."""
    return classified_bars_sql(
        f"""(SELECT *, sum(total_volume) OVER earlier / count(*) OVER earlier AS avg_volume FROM {bars}
             WINDOW earlier AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""
    )


def anomaly_rows_sql(classified_bars: str) -> str:
    """Return SQL that selects anomalous bars in the anomaly table's schema."""
    return f"""(
    SELECT symbol, exchange, window_start, window_end, open_price, close_price, price_change,
           price_change_pct, total_volume, {round_sql("avg_volume", 2)} AS avg_volume,
           {round_sql("volume_ratio", 2)} AS volume_ratio, anomaly_type
    FROM {classified_bars} WHERE anomaly_type IS NOT NULL)"""


SCORED_BARS = scored_history_sql("minute_bars")
ANOMALIES = anomaly_rows_sql(SCORED_BARS)

RETURNS = """(
    SELECT bar.symbol, bar.exchange, bar.window_start, ln(bar.close_price / prior.close_price) AS r
    FROM minute_bars bar JOIN minute_bars prior
      ON bar.symbol = prior.symbol AND bar.exchange IS NOT DISTINCT FROM prior.exchange
     AND bar.window_start = prior.window_start + INTERVAL 1 MINUTE)"""

WATCHED_SYMBOLS = """(SELECT DISTINCT list_id, replace(ticker, '.NS', '') AS symbol
              FROM watchlists WHERE ticker IS NOT NULL)"""

# All messages with the seven tick fields parsed. ``document`` is the payload if it is a JSON object, otherwise null.
DECODED_MESSAGES = r"""(
    SELECT *, document ->> 'event_id' AS event_id, document ->> 'symbol' AS symbol,
           document ->> 'exchange' AS exchange,
           CASE WHEN json_type(document, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (document ->> 'price') IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(document ->> 'price' AS DOUBLE) END AS price,
           CASE WHEN json_type(document, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> 'volume' AS BIGINT) END AS volume,
           CASE WHEN json_type(document, '$.event_time') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(try_cast(document ->> 'event_time' AS BIGINT))
                WHEN regexp_matches(document ->> 'event_time', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
                THEN try_cast(document ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
           document ->> 'source' AS source
    FROM (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
          FROM (SELECT *, try(decode(value)) AS text FROM tick_messages)))"""
