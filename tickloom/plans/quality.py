"""Data quality checks for feed errors and data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.housekeeping import quarantine, write_dead_letters
from tickloom.operators import feed_audit, market, message_shapes, price_checks
from tickloom.plans import shared_sql as sql
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and quarantine tables, and return quarantined ticks with all rule violations."""
    tables = quarantine(
        load(spark, data_dir, "bronze_ticks"), new_scratch_path(spark, "quarantine")
    )
    return tables["quarantine"].drop("ingested_at")


TICK_QUARANTINE_SQL = f"""
SELECT arrival_no, {sql.TICK_COLUMNS}, concat_ws(',',
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN symbol IS NULL THEN 'missing_symbol' END,
    CASE WHEN event_time IS NULL THEN 'missing_event_time' END,
    CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' END,
    CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END) AS reasons
FROM bronze_ticks WHERE reasons != ''
"""


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed messages to a dead-letter table and return each one's partition, offset and failure reason."""
    dead_letters = write_dead_letters(
        load(spark, data_dir, "tick_messages"), new_scratch_path(spark, "dead-letters")
    )
    return dead_letters.select(
        "partition_no", "offset_no", "reason", "bad_fields", "payload_bytes"
    )


DEAD_LETTER_MESSAGES_SQL = f"""
WITH checked AS (
    SELECT *, coalesce(octet_length(value), 0)::INT AS payload_bytes, nullif(concat_ws(',',
        CASE WHEN price IS NULL AND json_type(document, '$.price') != 'NULL' THEN 'price' END,
        CASE WHEN volume IS NULL AND json_type(document, '$.volume') != 'NULL' THEN 'volume' END,
        CASE WHEN event_time IS NULL AND json_type(document, '$.event_time') != 'NULL' THEN 'event_time' END
    ), '') AS bad_fields
    FROM {sql.DECODED_MESSAGES})
SELECT DISTINCT partition_no, offset_no,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN document IS NULL THEN 'not_object'
            ELSE 'bad_field' END AS reason,
       bad_fields, payload_bytes
FROM checked WHERE document IS NULL OR bad_fields IS NOT NULL
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's JSON fields and types by day to detect added fields, renames and type changes."""
    return message_shapes.count_field_types_by_day(
        load(spark, data_dir, "tick_messages")
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT *, string_split('{sql.TICK_COLUMNS}', ', ') AS declared,
           count(*) OVER (PARTITION BY received_date) AS counted
    FROM (SELECT DISTINCT partition_no, offset_no, received_at, received_at::DATE AS received_date, document
          FROM {sql.DECODED_MESSAGES} WHERE document IS NOT NULL)),
fields AS (
    SELECT *, coalesce(json_type(document, '/' || field_name), 'missing') AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(document) || declared)) AS field_name FROM objects)),
typed AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind != 'DOUBLE' THEN lower(kind)
                   WHEN regexp_full_match(document ->> field_name, '-?[0-9]+') THEN 'integer'
                   ELSE 'float' END AS json_type,
           min(received_at) OVER (PARTITION BY field_name, json_type) AS first_seen
    FROM fields)
SELECT received_date, field_name, json_type, list_contains(declared, field_name) AS is_declared,
       count(*) AS messages, count(*) / max(counted) AS share, first_seen
FROM typed GROUP BY ALL
"""


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows that are invalid, duplicated or retained for silver, per ingestion date and feed."""
    return feed_audit.compute_daily_feed_quality(load(spark, data_dir, "bronze_ticks"))


FEED_QUALITY_DAILY_SQL = f"""
WITH marked AS (
    SELECT *, {sql.IS_VALID} AS is_valid,
           arrival_no IN (SELECT arrival_no FROM {sql.deduplicated_ticks_sql("bronze_ticks")}) AS is_kept
    FROM bronze_ticks)
SELECT ingested_at::DATE AS ingest_date, source, count(*) AS received_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_rows, count(*) FILTER (is_kept) AS kept_rows,
       coalesce(sum(volume) FILTER (is_kept), 0)::BIGINT AS kept_volume, kept_rows / received_rows AS kept_share
FROM marked GROUP BY ingest_date, source
"""


def duplicate_tick_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting ticks with the same symbol and event time, where deduplication loses information."""
    return feed_audit.find_conflicting_duplicates(load(spark, data_dir, "bronze_ticks"))


DUPLICATE_TICK_CONFLICTS_SQL = f"""
SELECT symbol, event_time, count(*) AS copies, count(DISTINCT (exchange, price, volume)) AS versions,
       count(DISTINCT [exchange]) AS exchanges, arg_min(price, arrival_no) AS kept_price,
       min(price) AS min_price, max(price) AS max_price,
       (sum(volume) - arg_min(volume, arrival_no))::BIGINT AS dropped_volume
FROM bronze_ticks WHERE {sql.IS_VALID} GROUP BY symbol, event_time HAVING versions > 1
"""


def lateness_allowance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped ticks and affected bars for each candidate watermark delay, to help tune that setting."""
    return feed_audit.compute_late_data_loss(load(spark, data_dir, "bronze_ticks"))


LATENESS_ALLOWANCE_CURVE_SQL = f"""
WITH lagged AS (
    SELECT *, max(epoch_us(event_time)) OVER earlier - epoch_us(event_time) AS lag
    FROM bronze_ticks WHERE {sql.IS_VALID}
    WINDOW earlier AS (ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT allowance_minutes, count(lag) AS late_ticks, coalesce(sum(volume), 0)::BIGINT AS late_volume,
       count(DISTINCT (symbol, exchange, date_trunc('minute', event_time))) FILTER (lag IS NOT NULL)
           AS affected_bars,
       late_ticks / (SELECT greatest(count(*), 1) FROM lagged) AS late_share
FROM (SELECT unnest([1, 2, 5, 10, 30, 60]) AS allowance_minutes)
LEFT JOIN lagged ON lag >= allowance_minutes * 60000000::BIGINT
GROUP BY allowance_minutes
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing offsets, redelivered messages and skew."""
    return feed_audit.audit_offsets(load(spark, data_dir, "tick_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT partition_no, offset_no, count(*) AS copies,
           coalesce(offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1, 0) AS gap
    FROM tick_messages GROUP BY partition_no, offset_no)
SELECT partition_no, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       count(*) / sum(count(*)) OVER () AS load_share
FROM offsets GROUP BY partition_no
"""


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent symbol spellings in the feeds, which silently split a symbol's bars and baselines."""
    return feed_audit.find_spelling_variants(load(spark, data_dir, "bronze_ticks"))


def bad_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid ticks priced far from the rolling median. These outliers cause false price anomalies."""
    return price_checks.outlying_ticks(load(spark, data_dir, "silver_ticks"))


BAD_PRICE_TICKS_SQL = f"""
SELECT symbol, event_time, exchange, event_id, price, median(price) OVER around AS median_price,
       (price - median_price) / median_price * 100 AS deviation_pct
FROM silver_ticks
WINDOW around AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 5 AND abs({sql.round_sql("deviation_pct", 4)}) >= 5
"""


def vendor_quote_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticks with vendor quotes and return minutes with missing data or mismatched close prices."""
    return price_checks.reconcile_closes(
        load(spark, data_dir, "silver_ticks"), load(spark, data_dir, "vendor_quotes")
    )


VENDOR_QUOTE_RECONCILIATION_SQL = f"""
WITH ours AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, arg_max(price, event_time) AS tick_close
    FROM silver_ticks WHERE exchange = 'NSE' GROUP BY ALL),
theirs AS (
    SELECT ticker[:-4] AS symbol, bar_time AS window_start, arg_max_null(close, fetched_at) AS vendor_close
    FROM vendor_quotes WHERE ends_with(ticker, '.NS') GROUP BY ALL
    HAVING isfinite(vendor_close) AND vendor_close > 0),
compared AS (
    SELECT *, (tick_close - vendor_close) / vendor_close * 100 AS difference_pct
    FROM ours FULL JOIN theirs USING (symbol, window_start))
SELECT symbol, window_start,
       CASE WHEN tick_close IS NULL THEN 'no_ticks' WHEN vendor_close IS NULL THEN 'no_quote'
            WHEN abs({sql.round_sql("difference_pct", 4)}) >= 0.5 THEN 'mismatch' END AS status,
       tick_close, vendor_close, difference_pct
FROM compared WHERE status IS NOT NULL
"""


def bar_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar coverage of active market minutes and the longest gap for each listing and date."""
    return market.compute_daily_coverage(load(spark, data_dir, "minute_bars"))


BAR_COMPLETENESS_DAILY_SQL = """
WITH listings AS (SELECT symbol, exchange, min(window_start)::DATE AS first_date FROM minute_bars GROUP BY ALL),
minutes AS (SELECT DISTINCT window_start, window_start::DATE AS trade_date FROM minute_bars),
expected AS (
    SELECT listings.symbol, listings.exchange, trade_date, bar.tick_count,
           count(bar.tick_count) OVER (PARTITION BY listings.symbol, listings.exchange, trade_date
                                       ORDER BY minutes.window_start) AS run
    FROM listings JOIN minutes ON trade_date >= first_date
    LEFT JOIN minute_bars bar ON bar.symbol = listings.symbol AND bar.window_start = minutes.window_start
                             AND bar.exchange IS NOT DISTINCT FROM listings.exchange),
runs AS (
    SELECT symbol, exchange, trade_date, count(tick_count) AS bars, count(*) - count(tick_count) AS missing
    FROM expected GROUP BY symbol, exchange, trade_date, run)
SELECT symbol, exchange, trade_date, sum(bars)::BIGINT AS bar_count, sum(missing)::BIGINT AS missing_minutes,
       sum(bars) / sum(bars + missing) AS coverage, max(missing) AS longest_gap
FROM runs GROUP BY symbol, exchange, trade_date
"""


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with an unchanged price for ten or more bars, indicating a stale feed that silence alerts miss."""
    return price_checks.detect_frozen_prices(load(spark, data_dir, "minute_bars"))


FROZEN_PRICE_RUNS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY window_start)
              - row_number() OVER (PARTITION BY symbol, exchange, low_price, high_price ORDER BY window_start) AS run
    FROM minute_bars)
SELECT symbol, exchange, low_price AS price, min(window_start) AS frozen_from, max(window_end) AS frozen_until,
       count(*) AS bar_count, sum(tick_count)::BIGINT AS tick_count
FROM numbered WHERE low_price = high_price
GROUP BY symbol, exchange, window_start::DATE, price, run HAVING count(*) >= 10
"""
