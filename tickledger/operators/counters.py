"""Aggregate ticks into the daily counters used by the validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from tickledger.functions.clock import period_start
from tickledger.functions.hours import missing_tick_hours_mask
from tickledger.functions.quotes import VALIDATION_RULES, tick_violations
from tickledger.limits import DEFAULT_LIMITS, QuoteLimits
from tickledger.operators.cleaning import (
    aggregate_copies,
    dedup_window,
    equals_next,
    without_nan,
)
from tickledger.operators.day_layout import SplitDays, split_days
from tickledger.schemas import DAY_KEY, QUOTE_COLUMNS

COUNTER_FIELDS = (
    "rows bigint, min_ts timestamp, max_ts timestamp, dropped_dupes bigint, dup_ts_count bigint, missing_mask int, "
    + ", ".join(f"{rule} bigint" for rule in VALIDATION_RULES)
)


def time_range_aggs() -> list[Column]:
    """Return aggregates for the earliest (`min_ts`) and latest (`max_ts`) timestamps."""
    return [
        F.min("timestamp_utc").alias("min_ts"),
        F.max("timestamp_utc").alias("max_ts"),
    ]


def tick_summary_aggs() -> list[Column]:
    """Return the row count aggregate (`rows`) followed by `time_range_aggs`."""
    return [count("*").alias("rows"), *time_range_aggs()]


def control_total_aggs(row_count: Column) -> list[Column]:
    """Return aggregates for total `rows` and `by_day`, a hash-weighted checksum that detects rows changing day."""
    day_weight = xxhash64(*DAY_KEY) % (1 << 18)
    return [
        zeroifnull(F.sum(row_count)).alias("rows"),
        zeroifnull(F.sum(row_count * day_weight)).alias("by_day"),
    ]


def compute_day_counters(
    days: SplitDays, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the `COUNTER_FIELDS` for each day. Duplicates count only toward `dropped_dupes`.

    Ticks that are already deduplicated must carry their original count in a `copies` column.
    """
    return _compute_counters(days, DAY_KEY, limits)


def compute_period_counters(
    ticks: DataFrame, seconds: int, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the counters per day and `period_start`. They are additive because duplicates never span periods."""
    period = period_start("timestamp_utc", seconds).alias("period_start")
    return _compute_counters(split_days(ticks), (*DAY_KEY, period), limits)


def fault_counter_aggs(limits: QuoteLimits, row_filter: Column) -> list[Column]:
    """Return aggregates for `missing_mask` and each rule's violation count among ticks matching `row_filter`."""
    violation_counts = (
        count_if(row_filter & violated).alias(name)
        for name, violated in tick_violations(limits).items()
    )
    return [missing_tick_hours_mask().alias("missing_mask"), *violation_counts]


def count_distinct_timestamps(
    ticks: DataFrame, keys: Sequence[Column | str] = DAY_KEY
) -> DataFrame:
    """Count distinct timestamps per key as `instants`. Null counts as one value."""
    return (
        ticks.select(*DAY_KEY, "timestamp_utc")
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("instants"))
    )


def merge_counters(
    partial_counters: DataFrame, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Merge partial counters, such as a day's hourly counters, into one row per key."""
    agg_funcs = {"min_ts": F.min, "max_ts": F.max, "missing_mask": bit_and}
    counter_cols = [
        name for name in partial_counters.columns if name not in (*keys, "period_start")
    ]
    return partial_counters.groupBy(*keys).agg(
        *(agg_funcs.get(name, F.sum)(name).alias(name) for name in counter_cols)
    )


def _compute_counters(
    days: SplitDays, keys: Sequence[Column | str], limits: QuoteLimits
) -> DataFrame:
    is_kept = col("is_kept")
    counter_aggs = [
        count_if(is_kept).alias("rows"),
        *time_range_aggs(),
        expr("sum(copies) - count_if(is_kept) AS dropped_dupes"),
        *fault_counter_aggs(limits, is_kept),
    ]

    def count_with_window(ticks: DataFrame) -> DataFrame:
        window = dedup_window()
        dedup_cols = {
            "copies": col("copies") if "copies" in ticks.columns else lit(1),
            "is_kept": ~equals_next(QUOTE_COLUMNS, window),
            "ends_instant": ~equals_next(["timestamp_utc"], window),
        }
        return (
            ticks.withColumns(dedup_cols)
            .groupBy(*keys)
            .agg(*counter_aggs, count_if("ends_instant").alias("instants"))
        )

    def count_with_aggregation(ticks: DataFrame) -> DataFrame:
        counters = (
            aggregate_copies(ticks)
            .withColumn("is_kept", lit(True))
            .groupBy(*keys)
            .agg(*counter_aggs)
        )
        # Count distinct timestamps separately to avoid shuffling every counter once per timestamp.
        ts_counts = count_distinct_timestamps(ticks, keys)
        return merge_counters(
            counters.unionByName(ts_counts, allowMissingColumns=True),
            counters.columns[: len(keys)],
        )

    counters = (
        days.then(without_nan)
        .then(count_with_window, spread=count_with_aggregation)
        .together()
    )
    return counters.withColumn("dup_ts_count", expr("rows - instants")).drop("instants")
