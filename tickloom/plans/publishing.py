"""Publish vendor quotes and stored ticks to the tick topic."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.publishing import publish_quotes, replay_ticks
from tickloom.operators.codec import decode_ticks
from tickloom.operators.quotes import deduplicate_quotes, quotes_to_ticks
from tickloom.plans.runs import replay_by_date
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import load
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.upserts import QuoteRevisions


def publish_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest quote for each watchlist ticker as a tick keyed by symbol, and return those ticks."""
    scratch_dir = new_scratch_path(spark, "publication")
    quotes = load(spark, data_dir, "vendor_quotes")
    watchlists = load(spark, data_dir, "watchlists")
    return publish_quotes(
        quotes,
        watchlists,
        FolderTopic(spark, f"{scratch_dir}/topic"),
        f"{scratch_dir}/skipped",
    )


def _quotes_to_ticks_sql(quotes: str) -> str:
    return f"""
SELECT ticker, md5(epoch_us(bar_time) || ':' || ticker) AS event_id, replace(ticker, '.NS', '') AS symbol,
       'NSE' AS exchange, close AS price, try_cast(trunc(quote.volume) AS BIGINT) AS volume,
       bar_time AS event_time, 'yfinance' AS source
FROM ({quotes}) quote
WHERE close IS NOT NULL AND try_cast(trunc(quote.volume) AS BIGINT) IS NOT NULL
"""


PUBLISH_LATEST_QUOTES_SQL = _quotes_to_ticks_sql("""
    SELECT * FROM vendor_quotes WHERE ticker IN (SELECT ticker FROM watchlists)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, fetched_at DESC) = 1
""")


def quote_history_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full vendor quote history to ticks with deterministic IDs to backfill a publisher outage."""
    return quotes_to_ticks(deduplicate_quotes(load(spark, data_dir, "vendor_quotes")))


QUOTE_HISTORY_TO_TICKS_SQL = _quotes_to_ticks_sql("""
    SELECT * FROM vendor_quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY fetched_at DESC) = 1
""")


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of vendor quotes, merging one fetch date at a time."""
    scratch_dir = new_scratch_path(spark, "quote-revisions")
    revisions = QuoteRevisions(spark, f"{scratch_dir}/versions")
    replay_by_date(
        revisions.start,
        load(spark, data_dir, "vendor_quotes"),
        "fetched_at",
        scratch_dir,
    )
    return revisions.read()


QUOTE_REVISION_HISTORY_SQL = """
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM vendor_quotes)
    WINDOW quote AS (PARTITION BY ticker, bar_time ORDER BY fetched_at)
    QUALIFY row_number() OVER quote = 1
         OR close IS DISTINCT FROM lag(close) OVER quote OR volume IS DISTINCT FROM lag(volume) OVER quote)
SELECT ticker, bar_time, (row_number() OVER quote)::INT AS version_no, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER quote AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW quote AS (PARTITION BY ticker, bar_time ORDER BY fetched_at)
"""


def republish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the silver ticks into a topic for another consumer, and return the records as text."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    replay_ticks(load(spark, data_dir, "silver_ticks"), topic)
    return decode_ticks(topic.read(), keep=["key", "value"]).selectExpr(
        "string(key) AS record_key", "event_time", "string(value) AS record_value"
    )
