"""Build time, trading-day and volume bars from the output of `get_valid_ticks`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    format_string,
    lag,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    when,
)

from tickledger.errors import ConfigurationError
from tickledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    truncate_to_second,
    trading_date,
    integer_divide,
)
from tickledger.functions.quotes import mid, round_half_up, spread, total_volume
from tickledger.limits import DEFAULT_LIMITS, QuoteLimits
from tickledger.operators.cleaning import get_valid_split_days
from tickledger.operators.slices import RunningAggregate, SlicedFrame
from tickledger.schemas import DAY_KEY, PRICE_COLUMNS, TICK_ORDER

BAR_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def first_tick_value(value: Column | str) -> Column:
    """Return an aggregate for the value at the group's first tick."""
    return min_by(value, struct(*TICK_ORDER))


def last_tick_value(value: Column | str) -> Column:
    """Return an aggregate for the value at the group's last tick."""
    return max_by(value, struct(*TICK_ORDER))


def last_quote() -> Column:
    """Return an aggregate for the group's last `bid` and `ask`. Spark computes it once, however often it is used."""
    return F.max(struct(*TICK_ORDER, *PRICE_COLUMNS))


def ohlc_aggs() -> list[Column]:
    """Return aggregates for the `ticks` count and the `open`, `high`, `low` and `close` of the mid price."""
    mid_price, closing_quote = mid(), last_quote()
    return [
        count("*").alias("ticks"),
        first_tick_value(mid_price).alias("open"),
        F.max(mid_price).alias("high"),
        F.min(mid_price).alias("low"),
        ((closing_quote["bid"] + closing_quote["ask"]) / 2).alias("close"),
    ]


def ohlc_rollup_aggs(start_col: str) -> dict[str, Column]:
    """Return aggregates that roll up OHLC bars, ordered by `start_col`, into a coarser bar."""
    return {
        "ticks": F.sum("ticks"),
        "open": min_by("open", start_col),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", start_col),
    }


def second_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and non-empty second, with OHLC, last quote, maximum spread and total volumes."""
    return ticks.groupBy(
        *DAY_KEY, truncate_to_second("timestamp_utc").alias("ts_second")
    ).agg(
        *ohlc_aggs(),
        *(last_quote()[side].alias(f"last_{side}") for side in PRICE_COLUMNS),
        F.max(spread()).alias("max_spread"),
        F.sum("bid_volume").alias("bid_volume"),
        F.sum("ask_volume").alias("ask_volume"),
    )


def build_second_bars_from_raw(
    ticks: DataFrame,
    limits: QuoteLimits = DEFAULT_LIMITS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Filter raw ticks to the valid ones and build `second_bars`. Non-skewed days are shuffled only once.

    Passing precomputed `counts` (see `split_days`) avoids scanning the ticks to count rows per day.
    """
    return get_valid_split_days(ticks, limits, counts).then(second_bars).together()


def get_minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last mid price for each symbol and non-empty minute."""
    minute = period_start("timestamp_utc", MINUTE).alias("minute_start")
    return (
        ticks.groupBy(*DAY_KEY, minute)
        .agg(last_tick_value(mid()).alias("close"))
        .drop("date")
    )


def build_multi_resolution_bars(
    ticks: DataFrame, widths: Sequence[int] = BAR_WIDTHS
) -> DataFrame:
    """Build bars of several widths. Ticks are aggregated once into base bars, which are rolled up to each width."""
    if any(width <= 0 or DAY % width for width in widths):
        raise ConfigurationError(f"Every width must divide a day: {widths}")
    base_bars = ticks.groupBy(
        *DAY_KEY, period_start("timestamp_utc", math.gcd(*widths)).alias("start")
    ).agg(
        *ohlc_aggs(),
        F.sum(spread()).alias("spreads"),
        F.sum(total_volume()).alias("volume"),
    )
    return (
        base_bars.withColumn("width_seconds", explode(lit(sorted(set(widths)))))
        .groupBy(
            "symbol",
            "width_seconds",
            period_start("start", col("width_seconds")).alias("bar_start"),
        )
        .agg(
            *(
                aggregate.alias(name)
                for name, aggregate in ohlc_rollup_aggs("start").items()
            ),
            expr("sum(spreads) / sum(ticks) AS mean_spread"),
            F.sum("volume").alias("volume"),
        )
    )


def build_market_day_bars(
    ticks: DataFrame, timezone: str = "America/New_York", rollover_hour: int = 17
) -> DataFrame:
    """Build daily bars by trading date, with the `price_change` since the symbol's previous close."""
    day = trading_date("timestamp_utc", timezone, rollover_hour).alias("trading_date")
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trading_date")
    )
    return (
        ticks.groupBy("symbol", day)
        .agg(*ohlc_aggs())
        .withColumn("price_change", col("close") - previous_close)
    )


def build_volume_bars(
    sliced_ticks: SlicedFrame, lots_per_bar: int = 20_000, lots_per_million: int = 100
) -> DataFrame:
    """Build bars of equal quoted volume. Each tick is assigned entirely to the bar in which its volume starts."""
    raw_lots = total_volume() * lots_per_million
    error_message = format_string(
        "Tick %d of %s has a volume too large to count in whole lots",
        "tick_id",
        "symbol",
    )
    lots = when(raw_lots < 2.0**53, round_half_up(raw_lots)).otherwise(
        raise_error(error_message)
    )
    tick_count, *price_aggs = ohlc_aggs()
    return (
        sliced_ticks.with_running(earlier_lots=RunningAggregate.total(lots))
        .groupBy(
            "symbol", integer_divide(col("earlier_lots"), lots_per_bar).alias("bar_no")
        )
        .agg(
            F.min("timestamp_utc").alias("bar_start"),
            F.max("timestamp_utc").alias("bar_end"),
            tick_count,
            F.sum(lots).alias("lots"),
            *price_aggs,
        )
    )
