"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SLOTS_PER_DAY = DAY // QUARTER_HOUR


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def _floor_micros_sql(timestamp: str, period: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(period)}L))"


def period_index(timestamp: str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``."""
    return F.expr(f"{_floor_micros_sql(timestamp, period)} div {to_micros(period)}L")


def period_start(timestamp: str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(timestamp, period)})")


def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)}L)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp, DAY)} div {to_micros(DAY)}L))"
    )


def day_slot(timestamp: str) -> Column:
    """Return the 15-minute slot of the UTC day, numbered 0 to 95."""
    return F.expr(
        f"int(pmod(unix_micros({timestamp}), {to_micros(DAY)}L) div {to_micros(QUARTER_HOUR)}L)"
    )


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or a null timestamp if ``epoch_micros`` is None."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def lateness_cutoff(max_event_micros: int | None, lateness: timedelta) -> int | None:
    """Return the time at or before which ticks are late, truncated to milliseconds like a watermark."""
    return (
        None
        if max_event_micros is None
        else max_event_micros // 1000 * 1000 - to_micros(lateness)
    )
