"""Schemas of the stored tables, declared once and passed to every read."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A listing is one symbol on one exchange. A null exchange counts as a separate listing.
LISTING_KEY = ("symbol", "exchange")
BAR_KEY = (*LISTING_KEY, "window_start")
TICK_KEY = ("symbol", "event_time")

WATCHLIST_SCHEMA = schema(list_id=LONG, ticker=STRING)

QUOTE_SCHEMA = schema(
    ticker=STRING, bar_time=TIMESTAMP, close=DOUBLE, volume=DOUBLE, fetched_at=TIMESTAMP
)

RECORD_SCHEMA = schema(key=BINARY, value=BINARY)

# A record's receive time and topic position. Sorting by these columns, in this order, gives arrival order.
TOPIC_POSITION_SCHEMA = schema(received_at=TIMESTAMP, partition_no=LONG, offset_no=LONG)

MESSAGE_SCHEMA = schema(RECORD_SCHEMA, TOPIC_POSITION_SCHEMA)

TICK_SCHEMA = schema(
    event_id=STRING,
    symbol=STRING,
    exchange=STRING,
    price=DOUBLE,
    volume=LONG,
    event_time=TIMESTAMP,
    source=STRING,
)

# Bronze ticks are either ingested from a topic or landed by a loader that assigns a sequence number.
INGESTED_TICK_SCHEMA = schema(TICK_SCHEMA, TOPIC_POSITION_SCHEMA)
LANDED_TICK_SCHEMA = schema(schema(arrival_no=LONG), TICK_SCHEMA, ingested_at=TIMESTAMP)

_BAR_WINDOW_SCHEMA = schema(
    symbol=STRING, exchange=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP
)

BAR_SCHEMA = schema(
    _BAR_WINDOW_SCHEMA,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    avg_price=DOUBLE,
    price_change=DOUBLE,
    price_change_pct=DOUBLE,
    total_volume=LONG,
    tick_count=LONG,
)

ANOMALY_SCHEMA = schema(
    _BAR_WINDOW_SCHEMA,
    open_price=DOUBLE,
    close_price=DOUBLE,
    price_change=DOUBLE,
    price_change_pct=DOUBLE,
    total_volume=LONG,
    avg_volume=DOUBLE,
    volume_ratio=DOUBLE,
    anomaly_type=STRING,
)

VOLUME_TOTALS_SCHEMA = schema(symbol=STRING, bar_count=LONG, volume_sum=LONG)

# Tables in a market data directory, each stored as ``<name>.parquet``.
MARKET_TABLE_SCHEMAS = {
    "watchlists": WATCHLIST_SCHEMA,
    "vendor_quotes": QUOTE_SCHEMA,
    "tick_messages": MESSAGE_SCHEMA,
    "bronze_ticks": LANDED_TICK_SCHEMA,
    "silver_ticks": TICK_SCHEMA,
    "minute_bars": BAR_SCHEMA,
}
