"""Detect market events in per-second bars, and compute trailing statistics and forward price moves."""

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tickledger.functions.clock import seconds_between
from tickledger.limits import DEFAULT_THRESHOLDS, EventThresholds
from tickledger.operators.keyed import lookup, union_all
from tickledger.operators.timeline import (
    with_time_window_columns,
    trailing_frame,
    trailing_mean,
    value_asof,
)
from tickledger.schemas import DAY_KEY

EVENT_TYPES = ("price_jump", "feed_gap", "wide_spread")


def step_from_previous(window: WindowSpec) -> dict[str, Column]:
    """Return columns for the close price `change` and the elapsed seconds (`pause`) since the previous bar."""
    return {
        "change": col("close") - lag("close").over(window),
        "pause": seconds_between(lag("ts_second").over(window), "ts_second"),
    }


def forward_price_change(window: WindowSpec, seconds: int) -> Column:
    """Return the price change over the next `seconds`, or null if the symbol's bars end before then."""
    last_bar_ts = F.max("ts_second").over(
        window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_full_horizon = seconds_between("ts_second", last_bar_ts) >= seconds
    return when(has_full_horizon, value_asof("close", window, seconds) - col("close"))


def explode_triggered_events(
    bar_deltas: DataFrame, thresholds: EventThresholds, *id_cols: str
) -> DataFrame:
    """Return one row per bar and triggered `event_type`, keeping `id_cols`. Requires `step_from_previous` columns."""
    change = col("change")
    pause = col("pause")
    max_spread = col("max_spread")
    magnitudes = {
        "price_jump": when(F.abs(change) > thresholds.price_jump, change),
        "feed_gap": when(pause > thresholds.feed_gap_seconds, pause.cast("double")),
        "wide_spread": when(max_spread > thresholds.wide_spread, max_spread),
    }
    events = bar_deltas.withColumns(magnitudes).unpivot(
        list(id_cols), list(EVENT_TYPES), "event_type", "magnitude"
    )
    return events.filter("magnitude IS NOT NULL")


def detect_market_events(
    bars: DataFrame, thresholds: EventThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect price jumps, feed gaps and wide spreads. Each bar is compared with the previous one, however old."""
    projected = bars.select(*DAY_KEY, "ts_second", "close", "max_spread")
    bar_deltas = with_time_window_columns(
        projected, "ts_second", step_from_previous, before=0
    )
    return explode_triggered_events(bar_deltas, thresholds, *DAY_KEY, "ts_second")


def read_adjacent_closes(
    changed: DataFrame,
    changed_dates: Collection[dt.date],
    dates: Collection[dt.date],
    read: Callable[..., DataFrame],
) -> DataFrame:
    """Call `read` on enough of `dates` to include each `changed` day's previous and next day for its symbol.

    Adjacent days are nearly always at most a weekend away. The search radius grows only around dates where a symbol
    has a longer gap, and no date is read twice.
    """
    all_dates, radius = sorted({*dates, *changed_dates}), 3
    pending, loaded, batches = set(changed_dates), set(), []
    while True:
        positions = [pos for pos, date in enumerate(all_dates) if date in pending]
        nearby_dates = {
            date
            for pos in positions
            for date in all_dates[max(pos - radius, 0) : pos + radius + 1]
        }
        batches.append(read(sorted(nearby_dates - loaded)))
        closes = union_all(batches)
        loaded = loaded | nearby_dates
        if len(loaded) in (0, len(all_dates)):
            return closes
        pos, window = array_position(
            lit(sorted(loaded)), col("date")
        ), Window.partitionBy("symbol").orderBy("date")
        prev_known = (col("date") <= all_dates[radius]) | (
            pos - lag(pos).over(window) <= radius
        )
        next_known = (col("date") >= all_dates[-radius - 1]) | (
            lead(pos).over(window) - pos <= radius
        )
        flagged = _flag_changed_periods(closes, changed.select(*DAY_KEY)).withColumn(
            "is_known", prev_known & next_known
        )
        pending &= set(
            flagged.filter("is_changed AND is_known IS NOT TRUE")
            .agg(collect_set("date"))
            .first()[0]
        )
        if not pending:
            return closes
        radius *= 4


def find_affected_periods(closes: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the `changed` periods (e.g. days) and the period after each, whose first bar has a new predecessor.

    `changed` holds the period key columns, symbol first, and `closes` holds each period's last bar. The result has
    the key columns and `is_changed`, which is false for periods that only follow a changed one.
    """
    follows_change = lag("is_changed").over(
        Window.partitionBy("symbol").orderBy(*changed.columns[1:])
    )
    flagged = _flag_changed_periods(closes, changed).withColumn(
        "follows", follows_change
    )
    return flagged.filter("is_changed OR follows").drop("follows")


def detect_period_events(
    bars: DataFrame, closes: DataFrame, periods: DataFrame, thresholds: EventThresholds
) -> DataFrame:
    """Detect market events in the `bars` of the given `periods`, using only the `closes` of all other periods."""
    other_closes = lookup(
        closes, periods, periods.columns, spread_by="ts_second", how="left_anti"
    )
    columns = [*DAY_KEY, "ts_second", "close", "max_spread"]
    history = bars.select(*columns, lit(True).alias("is_wanted")).union(
        other_closes.select(*columns, lit(False))
    )
    bar_deltas = with_time_window_columns(
        history, "ts_second", step_from_previous, before=0
    ).filter("is_wanted")
    return explode_triggered_events(bar_deltas, thresholds, *DAY_KEY, "ts_second")


def _flag_changed_periods(closes: DataFrame, changed: DataFrame) -> DataFrame:
    combined = changed.withColumn("is_changed", lit(True)).union(
        closes.select(*changed.columns, lit(False))
    )
    return combined.groupBy(*changed.columns).agg(
        bool_or("is_changed").alias("is_changed")
    )


def diff_events(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the events `added`, `withdrawn` or `revised` between `old` and `new`, with both magnitudes."""
    join_keys = ["symbol", "ts_second", "event_type"]
    joined = old.select(*join_keys, col("magnitude").alias("old_magnitude")).join(
        new.select(*join_keys, col("magnitude").alias("new_magnitude")),
        join_keys,
        "full",
    )
    change = (
        when(isnull("old_magnitude"), "added")
        .when(isnull("new_magnitude"), "withdrawn")
        .when(expr("abs(new_magnitude - old_magnitude)") > tolerance, "revised")
    )
    return joined.select(
        *join_keys, change.alias("change"), "old_magnitude", "new_magnitude"
    ).filter("change IS NOT NULL")


def compute_trailing_stats(
    bars: DataFrame, short_seconds: int = 60, long_seconds: int = 300
) -> DataFrame:
    """Compute each bar's ticks, range, bid share and change over `short_seconds`, and mean close over `long_seconds`."""

    def build_stat_columns(window: WindowSpec) -> dict[str, Column]:
        short_window = trailing_frame(window, short_seconds)
        bid_volume = F.sum("bid_volume").over(short_window)
        ask_volume = F.sum("ask_volume").over(short_window)
        return {
            f"ticks_{short_seconds}": F.sum("ticks").over(short_window),
            f"range_{short_seconds}": F.max("close").over(short_window)
            - F.min("close").over(short_window),
            f"bid_share_{short_seconds}": try_divide(
                bid_volume, bid_volume + ask_volume
            ),
            f"mean_close_{long_seconds}": trailing_mean("close", window, long_seconds),
            f"change_{short_seconds}": col("close")
            - value_asof("close", window, -short_seconds),
        }

    input_cols = ("ticks", "bid_volume", "ask_volume")
    projected = bars.select("symbol", "ts_second", "close", *input_cols)
    return with_time_window_columns(
        projected,
        "ts_second",
        build_stat_columns,
        before=max(short_seconds, long_seconds),
    ).drop(*input_cols)


def compute_forward_moves(
    bars: DataFrame, horizons: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Compute every bar's forward price change at each of the `horizons`, given in seconds."""
    return with_time_window_columns(
        bars.select("symbol", "ts_second", "close"),
        "ts_second",
        lambda window: {
            f"move_{seconds}": forward_price_change(window, seconds)
            for seconds in horizons
        },
        after=max(horizons),
    )


def measure_jump_follow_through(
    bars: DataFrame,
    horizons: Sequence[int] = (10, 60, 300),
    thresholds: EventThresholds = DEFAULT_THRESHOLDS,
    max_gap_seconds: int = 60,
    flat_tolerance: float = 0.000001,
) -> DataFrame:
    """Summarize mean follow-through, continuations and reversals after price jumps by symbol, direction and horizon.

    A change after a gap longer than `max_gap_seconds` is not a jump. A move within `flat_tolerance` counts as neither
    a continuation nor a reversal.
    """

    def build_move_columns(window: WindowSpec) -> dict[str, Column]:
        moves = [
            struct(
                lit(seconds).alias("horizon_seconds"),
                forward_price_change(window, seconds).alias("move"),
            )
            for seconds in horizons
        ]
        return {**step_from_previous(window), "moves": array(*moves)}

    change = col("change")
    follow_through = expr("signum(change) * move")
    return (
        with_time_window_columns(
            bars.select("symbol", "ts_second", "close"),
            "ts_second",
            build_move_columns,
            before=0,
            after=max(horizons),
        )
        .filter(
            (F.abs(change) > thresholds.price_jump) & (col("pause") <= max_gap_seconds)
        )
        .select("symbol", "change", inline("moves"))
        .filter("move IS NOT NULL")
        .groupBy(
            "symbol",
            when(change > 0, "up").otherwise("down").alias("direction"),
            "horizon_seconds",
        )
        .agg(
            count("*").alias("jumps"),
            avg(follow_through).alias("mean_follow"),
            count_if(follow_through > flat_tolerance).alias("continued"),
            count_if(follow_through < -flat_tolerance).alias("reversed"),
        )
    )
