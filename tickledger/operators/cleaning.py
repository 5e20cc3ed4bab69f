"""Deduplicate and validate ticks, and normalize tick files from external sources."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    struct,
    when,
)

from tickledger.errors import SchemaError
from tickledger.functions.clock import millis_between, utc_date
from tickledger.functions.parsing import (
    detect_timestamp_format,
    is_unreadable_price,
    parse_instant,
    parse_price,
)
from tickledger.functions.quotes import (
    is_valid_tick,
    nan_to_null,
    spread,
    spread_band,
    tick_violations,
)
from tickledger.limits import DEFAULT_LIMITS, PIPS_PER_UNIT, QuoteLimits
from tickledger.operators.day_layout import SplitDays, split_days
from tickledger.operators.slices import RunningAggregate, SlicedFrame
from tickledger.schemas import DAY_KEY, NUMERIC_COLUMNS, QUOTE_COLUMNS, TICK_ORDER


def without_nan(ticks: DataFrame) -> DataFrame:
    """Replace NaN with null, so that missing values have a single representation."""
    return ticks.withColumns({name: nan_to_null(name) for name in NUMERIC_COLUMNS})


def dedup_window(
    quote_cols: Sequence[Column | str] = QUOTE_COLUMNS, day: Sequence[str] = DAY_KEY
) -> WindowSpec:
    """Return a per-day window in time order, in which duplicates are adjacent and the first occurrence sorts last.

    Use only for the non-skewed days of a `SplitDays`, which are known to fit in a single task.
    """
    return Window.partitionBy(*day).orderBy(*quote_cols, desc("tick_id"))


def equals_next(cols: Sequence[Column | str], window: WindowSpec) -> Column:
    """Return whether a next row exists and matches on `cols`, using null-safe equality."""
    matches_next = isnotnull(lead("tick_id").over(window))
    for col in cols:
        matches_next &= equal_null(col, lead(col).over(window))
    return matches_next


def aggregate_copies(
    ticks: DataFrame, *extra: Column, compared: Callable[[str], Column] = F.col
) -> DataFrame:
    """Skew-safe `merge_duplicates`: combine duplicates map-side, then shuffle on the whole quote.

    `extra` adds aggregates over each group of duplicates, and `compared` normalizes numeric columns for comparison.
    """
    copies = F.sum("copies") if "copies" in ticks.columns else count("*")
    # Grouping keys normalize -0.0 to 0.0, so take the numeric values from the first occurrence.
    keys = [
        *DAY_KEY,
        "timestamp_utc",
        *(compared(name).alias(f"_{name}") for name in NUMERIC_COLUMNS),
    ]
    first_values = (min_by(name, "tick_id").alias(name) for name in NUMERIC_COLUMNS)
    merged = ticks.groupBy(*keys).agg(
        *first_values, F.min("tick_id").alias("tick_id"), copies.alias("copies"), *extra
    )
    return merged.drop(*(f"_{name}" for name in NUMERIC_COLUMNS))


def merge_duplicates(days: SplitDays) -> SplitDays:
    """Deduplicate quotes within each day, keeping the lowest `tick_id` and counting occurrences in `copies`.

    If the input already has a `copies` column, its values are summed.
    """

    def merge_by_sorting(ticks: DataFrame) -> DataFrame:
        window = dedup_window()
        if "copies" in ticks.columns:
            copies = F.sum("copies").over(
                window.orderBy(*QUOTE_COLUMNS).rangeBetween(
                    Window.currentRow, Window.currentRow
                )
            )
        else:
            copies = (
                row_number().over(window)
                - rank().over(window.orderBy(*QUOTE_COLUMNS))
                + 1
            ).cast("bigint")
        flagged = ticks.withColumns(
            {"copies": copies, "_repeat": equals_next(QUOTE_COLUMNS, window)}
        )
        return flagged.filter("NOT _repeat").select(
            *DAY_KEY, *QUOTE_COLUMNS, "tick_id", "copies"
        )

    return days.then(merge_by_sorting, spread=aggregate_copies)


def deduplicate_split_days(ticks: DataFrame) -> SplitDays:
    """Replace NaN with null, then split the days and apply `merge_duplicates`."""
    return merge_duplicates(split_days(without_nan(ticks)))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Return the result of `deduplicate_split_days` as a single DataFrame."""
    return deduplicate_split_days(ticks).together()


def flag_repeats_by_sorting(days: DataFrame, day: Sequence[str] = DAY_KEY) -> DataFrame:
    """Add `is_repeat` as in `with_duplicate_flag`, using a window. Each `day` partition must fit in a single task."""
    normalized = {f"_{name}": nan_to_null(name) for name in NUMERIC_COLUMNS}
    quote_cols = ["timestamp_utc", *normalized]
    is_duplicate = equals_next(quote_cols, dedup_window(quote_cols, day))
    return days.withColumns(normalized).select(
        *days.columns, is_duplicate.alias("is_repeat")
    )


def with_duplicate_flag(ticks: DataFrame) -> DataFrame:
    """Add `is_repeat`, true if the day has the same quote with a lower id. NaN is compared as null but preserved."""

    def flag_by_joining(days: DataFrame) -> DataFrame:
        # Join on the id rather than the quote, so that heavily duplicated quotes do not cause skew.
        join_keys = ["tick_id", *DAY_KEY]
        first_occurrences = aggregate_copies(without_nan(days)).select(
            *join_keys, "copies"
        )
        return days.join(first_occurrences, join_keys, "left").select(
            *days.columns, isnull("copies").alias("is_repeat")
        )

    return (
        split_days(ticks)
        .then(flag_repeats_by_sorting, spread=flag_by_joining)
        .together()
    )


def keep_first_occurrences(ticks: DataFrame) -> DataFrame:
    """Drop duplicates, keeping the first occurrence of each quote unchanged."""
    return with_duplicate_flag(ticks).filter("NOT is_repeat").drop("is_repeat")


def get_valid_split_days(
    ticks: DataFrame,
    limits: QuoteLimits = DEFAULT_LIMITS,
    counts: DataFrame | None = None,
) -> SplitDays:
    """Like `get_valid_ticks`, but return `SplitDays` for further per-day processing. For `counts`, see `split_days`."""
    return merge_duplicates(
        split_days(ticks, where=is_valid_tick(limits), counts=counts)
    )


def get_valid_ticks(
    ticks: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the ticks valid for analysis: timestamped within their day, within the limits, and deduplicated."""
    return get_valid_split_days(ticks, limits).together().drop("copies")


def get_valid_sequence(
    ticks: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> SlicedFrame:
    """Return each symbol's valid ticks (see `get_valid_ticks`) in time order, sliced for sequential processing."""
    return get_valid_split_days(ticks, limits).in_order(["symbol"], TICK_ORDER)


def with_day_position(days: SplitDays) -> DataFrame:
    """Add each tick's 1-based `position` within its day, ordered by timestamp (nulls last) and then by arrival."""
    flagged = days.with_column("_untimed", isnull("timestamp_utc"))
    return (
        flagged.in_order(DAY_KEY, ("_untimed", *TICK_ORDER))
        .with_position()
        .drop("_untimed")
    )


def deduplicate_and_order_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate as in `deduplicate_ticks` and add each tick's `position` within its day."""
    return with_day_position(deduplicate_split_days(ticks))


def with_rejection_reasons(
    ticks: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add `reasons`, a comma-separated list of every reason `get_valid_ticks` rejects the row; empty if it is valid."""
    violations = tick_violations(limits)
    conditions = {
        "null_timestamp": violations["null_timestamp"],
        "timestamps_outside_day": violations["outside_day"],
        "bad_values": violations["bad_bid"] | violations["bad_ask"],
        "bid_gt_ask": violations["crossed"],
        "bad_volume_values": violations["bad_bid_volume"]
        | violations["bad_ask_volume"],
        "negative_volume": violations["negative_bid_volume"]
        | violations["negative_ask_volume"],
        "spread_too_large": violations["too_wide"],
        "price_out_of_bounds": violations["off_scale"],
        "duplicate": F.col("is_repeat"),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in conditions.items())
    )
    return with_duplicate_flag(ticks).select(*ticks.columns, reasons.alias("reasons"))


def with_spread(ticks: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add each tick's `spread`, its value in pips (`spread_pips`), and its spread `band`."""
    spread_col = spread()
    return ticks.withColumns(
        {
            "spread": spread_col,
            "spread_pips": spread_col * PIPS_PER_UNIT,
            "band": spread_band(limits),
        }
    )


def measure_arrival_order(sliced_ticks: SlicedFrame) -> DataFrame:
    """Compute out-of-order metrics for each group of ticks by comparing stored order with time order.

    `backward_steps` counts rows earlier than the previous row, `late_rows` counts rows earlier than any preceding row,
    and `max_late_ms` is the maximum lateness. Rows with a null timestamp are counted but excluded from comparisons.
    """
    timestamp = F.col("timestamp_utc")
    running = sliced_ticks.with_running(
        previous=RunningAggregate.highest(
            when(timestamp.isNotNull(), struct(*sliced_ticks.order, timestamp))
        ),
        newest=RunningAggregate.highest(timestamp),
    )
    metrics = running.groupBy(*sliced_ticks.keys).agg(
        count("*").alias("rows"),
        count_if(timestamp.isNull()).alias("null_timestamps"),
        count_if(timestamp < F.col("previous.timestamp_utc")).alias("backward_steps"),
        count_if(timestamp < F.col("newest")).alias("late_rows"),
        greatest(F.max(millis_between(timestamp, "newest")), lit(0)).alias(
            "max_late_ms"
        ),
    )
    return metrics.withColumn(
        "is_sorted", expr("backward_steps = 0 AND null_timestamps = 0")
    )


def measure_daily_arrival_order(ticks: DataFrame) -> DataFrame:
    """Apply `measure_arrival_order` to each daily file."""
    return measure_arrival_order(split_days(ticks).in_order(DAY_KEY, ["tick_id"]))


def with_utc_timestamps(
    external_ticks: DataFrame, text_col: str = "timestamp_text"
) -> DataFrame:
    """Parse `text_col` into `timestamp_utc` and `date`. `form` holds the detected format, or `invalid` if unparseable."""
    timestamp_format = when(isnull("timestamp_utc"), "invalid").otherwise(
        detect_timestamp_format(text_col)
    )
    parsed = external_ticks.withColumn("timestamp_utc", parse_instant(text_col))
    return parsed.withColumns(
        {"form": timestamp_format, "date": utc_date("timestamp_utc")}
    )


def cast_numeric_columns(
    external_ticks: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Cast string or numeric price and volume columns to double, replacing NaN with null.

    `failed_columns` lists the columns that failed to parse in each row. With `strict`, any failure raises `SchemaError`.
    """
    dtypes = dict(external_ticks.dtypes)
    missing_cols = [name for name in NUMERIC_COLUMNS if name not in dtypes]
    if missing_cols:
        raise SchemaError(f"Required columns are absent: {', '.join(missing_cols)}")

    string_cols = [name for name in NUMERIC_COLUMNS if dtypes[name] == "string"]
    failed_cols = concat_ws(
        ",", *(when(is_unreadable_price(name), name) for name in string_cols)
    )
    casts = {
        name: (
            parse_price(name)
            if name in string_cols
            else nan_to_null(F.col(name).cast("double"))
        )
        for name in NUMERIC_COLUMNS
    }
    conformed = external_ticks.withColumn("failed_columns", failed_cols).withColumns(
        casts
    )
    if strict and (failure_count := conformed.filter("failed_columns <> ''").count()):
        raise SchemaError(
            f"{failure_count} rows hold a price or volume that is not a number"
        )
    return conformed
