"""One-minute vendor quotes: latest values, version history and conversion to ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.symbols import PRIMARY_EXCHANGE, TICKER_SUFFIX, ticker_to_symbol
from tickloom.operators.joins import lookup_side
from tickloom.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    QUOTE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)

# The `source` value for ticks derived from vendor quotes.
VENDOR_SOURCE = "yfinance"

QUOTE_VERSION_SCHEMA = schema(
    ticker=STRING,
    bar_time=TIMESTAMP,
    version_no=INT,
    close=DOUBLE,
    volume=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)

# Why a quote cannot be converted to a tick, or null if valid. NaN sorts above every number, so it is out of range.
_REJECTION_REASON_SQL = """CASE WHEN close IS NULL THEN 'no_close'
                 WHEN volume IS NULL THEN 'no_volume'
                 WHEN volume < -pow(2, 63) OR volume >= pow(2, 63) THEN 'volume_out_of_range' END"""


def get_latest_quotes(
    quotes: DataFrame, watchlists: DataFrame | None = None
) -> DataFrame:
    """Return the last fetch of each ticker's latest quote, optionally limited to tickers on ``watchlists``."""
    if watchlists is not None:
        quotes = quotes.join(
            lookup_side(watchlists.select("ticker").distinct()), "ticker"
        )
    latest_df = quotes.groupBy("ticker").agg(
        *alias_columns(quote="max(struct(bar_time, fetched_at, close, volume))")
    )
    return latest_df.selectExpr("ticker", "quote.*")


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the most recently fetched quote for each ticker and minute."""
    latest_fetch_exprs = {
        name: f"max_by({name}, fetched_at)"
        for name in ("close", "volume", "fetched_at")
    }
    return quotes.groupBy("ticker", "bar_time").agg(
        *alias_columns(**latest_fetch_exprs)
    )


def quotes_to_ticks(
    quotes: DataFrame,
    suffix: str = TICKER_SUFFIX,
    exchange: str = PRIMARY_EXCHANGE,
    source: str = VENDOR_SOURCE,
) -> DataFrame:
    """Convert quotes that have a close and a volume within BIGINT range to ticks, keeping the ``ticker`` column.

    The event ID is a hash of ticker and minute, so it is deterministic across task retries and reloads.
    """
    return quotes.filter(f"{_REJECTION_REASON_SQL} IS NULL").select(
        "ticker",
        F.expr("md5(concat(unix_micros(bar_time), ':', ticker)) AS event_id"),
        ticker_to_symbol("ticker", suffix).alias("symbol"),
        F.lit(exchange).alias("exchange"),
        F.expr("close AS price"),
        F.expr("try_cast(volume AS BIGINT) AS volume"),
        F.expr("bar_time AS event_time"),
        F.lit(source).alias("source"),
    )


def get_rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that :func:`quotes_to_ticks` filters out, with the rejection ``reason``."""
    return quotes.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def build_quote_versions(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version and validity interval for each fetch that changed a quote."""
    fetch_window = Window.partitionBy("ticker", "bar_time").orderBy("fetched_at")
    tracked_values = F.struct("close", "volume")
    return (
        fetches.distinct()
        .withColumn(
            "_same", tracked_values.eqNullSafe(F.lag(tracked_values).over(fetch_window))
        )
        .filter("NOT _same")
        .withColumns(
            {
                "version_no": F.row_number().over(fetch_window),
                "valid_to": F.lead("fetched_at").over(fetch_window),
            }
        )
        .selectExpr("*", "fetched_at AS valid_from", "valid_to IS NULL AS is_current")
        .selectExpr(*QUOTE_VERSION_SCHEMA.names)
    )


def merge_quote_versions(versions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge later fetches into the stored version history. Idempotent: previously merged fetches have no effect."""
    existing_fetches_df = versions.withColumnRenamed(
        "valid_from", "fetched_at"
    ).selectExpr(*QUOTE_SCHEMA.names)
    return build_quote_versions(existing_fetches_df.unionByName(fetches))
