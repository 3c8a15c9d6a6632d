"""Encode and decode ticks as topic records: the symbol as key and a JSON object as value, both in UTF-8."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import TICK_SCHEMA

# Fields whose JSON value can have the wrong type. The other fields accept any value.
TYPED_FIELDS = ("price", "volume", "event_time")

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = "map('allowSingleQuotes', 'false')"

# Read event_time as a string, because Spark's timestamp parser also accepts a bare year or time of day.
_WIRE_SCHEMA_DDL = (
    "event_id STRING, symbol STRING, exchange STRING, price DOUBLE, volume BIGINT, "
    "event_time STRING, source STRING"
)

# An ISO-8601 date-time and its optional UTC offset.
_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

# ISO-8601 basic format (no dashes or colons), up to the minute.
_BASIC_DATE_TIME_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"

# Infinity literals that Spark's parser accepts but the message format does not.
_NONSTANDARD_INFINITIES = "('+INF', '-INF', '+Infinity')"

# Bound on epoch seconds that prevents timestamp overflow.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def encode_ticks(ticks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each tick to a ``key`` and ``value`` record, passing through the ``keep`` columns."""
    return ticks.select(
        F.col("symbol").cast("binary").alias("key"),
        F.to_json(F.struct(*TICK_SCHEMA.names), _WRITE_OPTIONS)
        .cast("binary")
        .alias("value"),
        *keep,
    )


def decode_ticks(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize each record to an unvalidated tick, passing through the ``keep`` columns.

    If the value is not exactly one complete JSON object, all seven tick fields are null. A missing or
    malformed field is null and does not affect the others. ``event_time`` must be an ISO-8601 date-time
    (UTC unless it has an offset) or an integer number of epoch seconds.
    """
    return _with_parsed_tick(records).selectExpr(*TICK_SCHEMA.names, *keep)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that :func:`decode_ticks` cannot fully parse, with the failure reason.

    ``reason`` is ``empty``, ``not_object`` or ``bad_field``; ``bad_fields`` lists the malformed fields.
    """
    bad_field_exprs = (
        f"IF({name} IS NULL AND {_reparse_field_sql(name)} IS NOT NULL, '{name}', NULL)"
        for name in TYPED_FIELDS
    )
    # The inline() generator blocks pushdown of the filter below, which would parse each message many more times.
    diagnostics_sql = f"inline(array(struct(_tick IS NOT NULL AS is_object, concat_ws(',', {', '.join(bad_field_exprs)}) AS lost)))"
    return (
        _with_parsed_tick(messages)
        .selectExpr(
            *messages.columns,
            "coalesce(length(value), 0) AS payload_bytes",
            diagnostics_sql,
        )
        .filter("NOT is_object OR lost != ''")
        .selectExpr(
            *messages.columns,
            """CASE WHEN payload_bytes = 0 THEN 'empty'
                    WHEN is_object THEN 'bad_field'
                    ELSE 'not_object' END AS reason""",
            "IF(is_object, lost, NULL) AS bad_fields",
            "payload_bytes",
        )
        .distinct()
    )


def _reparse_field_sql(field: str, data_type: str = "STRING") -> str:
    """Build SQL that reparses a single field, for the rare messages where the first parse is ambiguous."""
    return f"from_json(_text, '{field} {data_type}', {_READ_OPTIONS}).{field}"


def _with_parsed_tick(records: DataFrame) -> DataFrame:
    # The parser stops after the first JSON value. To detect trailing text, wrap the payload in an array that must end
    # with exactly one sentinel element. The sentinel is the payload's own hash, so a payload cannot forge it.
    envelope_sql = f"""from_json(concat('[', _text, ',{{"volume":', xxhash64(_text), '}}]'),
                             'ARRAY<STRUCT<{_WIRE_SCHEMA_DDL}>>', {_READ_OPTIONS})"""
    is_well_formed = (
        "size(_envelope) = 2 AND get(_envelope, 1).volume = xxhash64(_text)"
    )
    price_sql = f"""IF(abs(_tick.price) = double('Infinity') AND {_reparse_field_sql("price")} IN {_NONSTANDARD_INFINITIES},
                   NULL, _tick.price)"""
    extended_format_sql = rf"""IF(substr(_tick.event_time, 9, 1) = 'T',
        regexp_replace(regexp_replace(_tick.event_time, r'^{_BASIC_DATE_TIME_PATTERN}(?=\d)', '$0:'),
                       r'^{_BASIC_DATE_TIME_PATTERN}', '$1-$2-$3T$4:$5'),
        _tick.event_time)"""
    time_col = "_time"
    with_seconds_sql = f"IF(substr({time_col}, 17, 1) = ':', {time_col}, overlay({time_col}, ':00', 17, 0))"
    event_time_sql = rf"""CASE
        WHEN {time_col} RLIKE r'^{_DATE_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({with_seconds_sql} AS TIMESTAMP_LTZ)
        WHEN {time_col} RLIKE r'^{_DATE_TIME_PATTERN}\z' THEN try_cast({with_seconds_sql} || 'Z' AS TIMESTAMP_LTZ)
        WHEN {time_col} RLIKE r'^-?\d{{1,18}}\z' AND abs(try_cast({time_col} AS BIGINT)) <= {_MAX_EPOCH_SECONDS}
            THEN timestamp_seconds({_reparse_field_sql("event_time", "BIGINT")})
    END"""
    field_exprs = {name: f"_tick.{name}" for name in TICK_SCHEMA.names} | {
        "price": price_sql,
        "event_time": event_time_sql,
    }
    return (
        records.selectExpr("*", "try_validate_utf8(string(value)) AS _text")
        .selectExpr("*", f"{envelope_sql} AS _envelope")
        .selectExpr("*", f"IF({is_well_formed}, get(_envelope, 0), NULL) AS _tick")
        .selectExpr("*", f"replace({extended_format_sql}, ',', '.') AS _time")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in field_exprs.items()))
    )
