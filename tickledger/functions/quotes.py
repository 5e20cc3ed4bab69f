"""Row-level column expressions for tick prices and volumes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, nanvl, when

from tickledger.functions.clock import DAY, utc_date
from tickledger.limits import POINTS_PER_UNIT, QuoteLimits
from tickledger.schemas import NUMERIC_COLUMNS, VOLUME_COLUMNS

# SQL predicates for all row-level violations. Each `{name}` placeholder is filled from a `QuoteLimits` field.
VALIDATION_RULES = {
    "null_timestamp": "timestamp_utc IS NULL",
    "outside_day": f"floor(unix_seconds(timestamp_utc) / {DAY}) <> unix_date(date)",
    **{
        f"bad_{name}": f"(abs({name}) < double('inf')) IS NOT TRUE"
        for name in NUMERIC_COLUMNS
    },
    **{f"negative_{name}": f"{name} < 0" for name in VOLUME_COLUMNS},
    "crossed": "nanvl(bid, NULL) > ask",
    "elevated": "nanvl(ask - bid, NULL) > double('{elevated_spread}')",
    "too_wide": "nanvl(ask - bid, NULL) > double('{max_spread}')",
    "off_scale": "bid < double('{min_price}') OR nanvl(ask, NULL) > double('{max_price}')",
}


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so it never satisfies a comparison. Spark treats NaN as greater than any number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def mid() -> Column:
    """Return the mid price, the average of bid and ask."""
    return expr("(bid + ask) / 2")


def spread() -> Column:
    """Return the unrounded spread (ask minus bid), or null if it is NaN."""
    return nan_to_null(expr("ask - bid"))


def total_volume() -> Column:
    """Return the sum of the bid and ask volumes."""
    return expr("bid_volume + ask_volume")


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded up. Avoids the decimal arithmetic of `F.round`."""
    return floor(value + 0.5)


def to_points(price_col: str) -> Column:
    """Convert a price to integer points for exact addition and comparison."""
    return round_half_up(col(price_col) * POINTS_PER_UNIT)


def level() -> Column:
    """Return bid plus ask in points. This is twice the mid price as an exact integer, so one pip equals 20."""
    return to_points("bid") + to_points("ask")


def spread_points() -> Column:
    """Return the spread in integer points."""
    return to_points("ask") - to_points("bid")


def volume_imbalance() -> Column:
    """Return the volume imbalance, from -1 (all ask volume) to 1 (all bid volume), or 0 if there is no volume."""
    return expr(
        "coalesce(try_divide(bid_volume - ask_volume, bid_volume + ask_volume), 0D)"
    )


def spread_band(limits: QuoteLimits) -> Column:
    """Classify the tick's spread against the validation limits."""
    tick_spread = spread()
    return (
        when(tick_spread.isNull(), "unknown")
        .when(tick_spread < 0, "crossed")
        .when(tick_spread > limits.max_spread, "too_large")
        .when(tick_spread > limits.elevated_spread, "elevated")
        .otherwise("normal")
    )


def tick_violations(limits: QuoteLimits) -> dict[str, Column]:
    """Build a predicate for each of the `VALIDATION_RULES` using `limits`. A null result is not a violation."""
    return {
        name: expr(rule.format_map(vars(limits)))
        for name, rule in VALIDATION_RULES.items()
    }


def is_valid_tick(limits: QuoteLimits) -> Column:
    """Return true if the tick has no errors. The range checks push down to the Parquet scan and also exclude NaN."""
    bid, ask = col("bid"), col("ask")
    in_range = (bid >= limits.min_price) & (bid <= ask) & (ask <= limits.max_price)
    for name in VOLUME_COLUMNS:
        volume = col(name)
        in_range &= (volume >= 0) & (volume < math.inf)
    return (
        in_range
        & (ask - bid <= limits.max_spread)
        & (utc_date("timestamp_utc") == col("date"))
    )
