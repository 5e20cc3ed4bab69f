"""UTC time arithmetic on epoch values, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Unlike `/`, this avoids a lossy cast to double."""
    return call_function("div", dividend, lit(divisor))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the `seconds`-long period containing the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the start of the `seconds`-long period containing the timestamp."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), 24).cast("int")


def hour_start(date: Column | str, hour: Column | int = 0) -> Column:
    """Return the timestamp `hour` hours after midnight UTC on the given date."""
    return timestamp_seconds((unix_date(date).cast("bigint") * 24 + hour) * HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in seconds between two timestamps, each truncated to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps, truncated to whole milliseconds."""
    return integer_divide(micros_between(start, end), 1_000)


def trading_date(
    timestamp: Column | str, zone: str = "America/New_York", rollover_hour: int = 17
) -> Column:
    """Return the trading date. Timestamps at or after the local rollover hour belong to the next date."""
    local_timestamp = from_utc_timestamp(timestamp, zone)
    return date_add(
        utc_date(local_timestamp),
        (utc_hour(local_timestamp) >= rollover_hour).cast("int"),
    )
