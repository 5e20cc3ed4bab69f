"""Sets of hours of the day, encoded as 24-bit masks so they can be aggregated in constant space."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    when,
)

from tickledger.functions.clock import utc_date, utc_hour

ALL_HOURS_MASK = (1 << 24) - 1


def missing_hours_mask(hour: Column) -> Column:
    """Aggregate a group into a bitmask of the hours that have no rows. Null hours are ignored."""
    present_mask = bit_or(call_function("shiftleft", lit(1), hour))
    return ALL_HOURS_MASK - coalesce(present_mask, lit(0))


def missing_tick_hours_mask() -> Column:
    """Aggregate a day's ticks into a bitmask of missing hours. Ticks timestamped outside the day are ignored."""
    return missing_hours_mask(
        when(utc_date("timestamp_utc") == col("date"), utc_hour("timestamp_utc"))
    )


def has_hour(mask: Column | str, hour: Column | str) -> Column:
    """Return whether the hour's bit is set in the mask."""
    return getbit(mask, hour) == 1


def mask_difference(mask: str, other_mask: str) -> Column:
    """Return a bitmask of the hours set in `mask` but not in `other_mask`."""
    return col(mask).bitwiseAND(bitwise_not(other_mask))


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return expr("sequence(0, 23)")


def mask_to_hours(mask: Column | str) -> Column:
    """Convert a bitmask to an array of hours in ascending order."""
    return F.filter(hours_of_day(), lambda hour: has_hour(mask, hour))
