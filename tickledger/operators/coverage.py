"""Find missing hours not explained by market closures, and derive outages, repair plans and coverage metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    median,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tickledger.functions.clock import HOUR, hour_start, seconds_between
from tickledger.functions.hours import (
    ALL_HOURS_MASK,
    has_hour,
    mask_to_hours,
    hours_of_day,
    mask_difference,
    missing_tick_hours_mask,
)
from tickledger.functions.names import feed_path
from tickledger.functions.statistics import array_median
from tickledger.functions.text import format_number_list
from tickledger.limits import DEFAULT_LIMITS, QuoteLimits
from tickledger.operators.calendar import (
    FRIDAY,
    fill_missing_days,
    with_calendar,
    with_trading_flag,
)
from tickledger.operators.cleaning import deduplicate_ticks
from tickledger.operators.decoding import inspect_bodies, undelivered_hours
from tickledger.operators.keyed import lookup, filter_by_date_range
from tickledger.operators.runs import merge_runs
from tickledger.schemas import DAY_KEY, HOUR_KEY
from tickledger.workspace import materialize


def unexpected_missing_mask(limits: QuoteLimits = DEFAULT_LIMITS) -> Column:
    """Return a day's `missing_mask`, or 0 if a market closure explains all of its missing hours.

    The market is closed all day on weekends and holidays, and after the close on Fridays. Days outside
    the calendar have no known closures, so all of their missing hours are unexpected.
    """
    mask = col("missing_mask")
    missing_before_close = mask.bitwiseAND((1 << limits.friday_close_hour) - 1)
    only_after_friday_close = (col("day_of_week") == FRIDAY) & (
        missing_before_close == 0
    )
    return when(
        expr("is_weekend OR is_us_holiday") | only_after_friday_close, 0
    ).otherwise(mask)


def compute_day_coverage(ticks: DataFrame) -> DataFrame:
    """Compute `missing_mask` for every day in each symbol's date range. Days without ticks are missing all hours."""
    stored_days = ticks.groupBy(*DAY_KEY).agg(
        missing_tick_hours_mask().alias("missing_mask")
    )
    return fill_missing_days(stored_days).fillna({"missing_mask": ALL_HOURS_MASK})


def find_day_gaps(
    ticks: DataFrame, calendar: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return every day in each symbol's date range with `gap_mask`, a bitmask of unexpectedly missing hours."""
    days = with_calendar(compute_day_coverage(ticks), calendar)
    return days.select(*DAY_KEY, unexpected_missing_mask(limits).alias("gap_mask"))


def explode_gap_hours(gaps: DataFrame) -> DataFrame:
    """Explode the output of `find_day_gaps` into one row per gap hour."""
    return gaps.select(*DAY_KEY, explode(mask_to_hours("gap_mask")).alias("hour"))


def find_outages(gaps: DataFrame) -> DataFrame:
    """Merge each symbol's consecutive gap hours into outage intervals, including across midnight."""
    hour = col("hour")
    hourly_intervals = explode_gap_hours(gaps).withColumns(
        {
            "span_start": hour_start("date", hour),
            "span_end": hour_start("date", hour + 1),
            "hours": lit(1),
        }
    )
    return merge_runs(
        [hourly_intervals],
        block=["date"],
        order=["span_start"],
        continues=lambda previous: previous("span_end") == col("span_start"),
        merged={
            "span_start": F.min("span_start"),
            "span_end": F.max("span_end"),
            "hours": F.sum("hours"),
        },
    )


def find_shared_outages(
    gaps: DataFrame, min_symbols: int = 2, min_share: float = 0.5
) -> DataFrame:
    """Find likely feed outages: hours missing for at least `min_symbols` and `min_share` of the covered symbols."""
    hours = gaps.withColumn("hour", explode(hours_of_day()))
    return (
        hours.groupBy(hour_start("date", col("hour")).alias("hour_start"))
        .agg(
            count("*").alias("symbols_covered"),
            count_if(has_hour("gap_mask", "hour")).alias("symbols_missing"),
        )
        .withColumn("missing_share", expr("symbols_missing / symbols_covered"))
        .filter(
            (col("symbols_missing") >= min_symbols)
            & (col("missing_share") >= min_share)
        )
    )


def inspect_gap_downloads(gaps: DataFrame, blobs: DataFrame) -> DataFrame:
    """Inspect the downloads for gap hours without decompressing any other blobs."""
    gap_day_blobs = lookup(
        filter_by_date_range(blobs, gaps), gaps, DAY_KEY, spread_by="blob_id"
    )
    return inspect_bodies(gap_day_blobs.filter(has_hour("gap_mask", "hour")))


def build_repair_plan(gaps: DataFrame, blobs: DataFrame) -> DataFrame:
    """Assign each gap hour an action: `reload` from the latest blob with ticks, or `download` if there is none."""
    gap_days = materialize(gaps.filter("gap_mask <> 0"))
    latest_nonempty_blob_id = F.max(when(col("records") > 0, col("blob_id")))
    hourly_downloads = (
        inspect_gap_downloads(gap_days, blobs)
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("downloads"), latest_nonempty_blob_id.alias("blob_id"))
    )
    return (
        explode_gap_hours(gap_days)
        .join(hourly_downloads, list(HOUR_KEY), "left")
        .select(
            *HOUR_KEY,
            feed_path().alias("path"),
            zeroifnull("downloads").alias("downloads"),
            "blob_id",
            when(isnull("blob_id"), "download").otherwise("reload").alias("action"),
        )
    )


def compute_delivery_delays(blobs: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Summarize delays and late hours per day. Delay is seconds from an hour's end to its first non-empty blob."""
    first_arrival = F.min(when(length("content") > 0, col("fetched_at")))
    delay = seconds_between(hour_start("date", col("hour") + 1), first_arrival).alias(
        "delay"
    )
    hourly_delays = blobs.groupBy(*HOUR_KEY).agg(count("*").alias("downloads"), delay)
    return hourly_delays.groupBy(*DAY_KEY).agg(
        F.sum("downloads").alias("downloads"),
        count("delay").alias("hours_landed"),
        count_if(col("delay") > late_after).alias("hours_late"),
        median("delay").alias("median_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def compare_missing_hours(blobs: DataFrame, ticks: DataFrame) -> DataFrame:
    """For days both downloaded and stored, list the hours missing from each source and from that source only."""
    fetched = (
        inspect_bodies(blobs)
        .groupBy(*DAY_KEY)
        .agg(undelivered_hours().alias("by_fetch"))
    )
    stored = ticks.groupBy(*DAY_KEY).agg(missing_tick_hours_mask().alias("by_data"))
    masks = {
        "fetch_missing": "by_fetch",
        "data_missing": "by_data",
        "fetch_only": mask_difference("by_fetch", "by_data"),
        "data_only": mask_difference("by_data", "by_fetch"),
    }
    hour_list_cols = [
        format_number_list(mask_to_hours(mask)).alias(name)
        for name, mask in masks.items()
    ]
    return fetched.join(stored, list(DAY_KEY)).select(*DAY_KEY, *hour_list_cols)


def compute_day_activity(
    ticks: DataFrame,
    holidays: DataFrame,
    lookback_days: int = 5,
    min_history_days: int = 3,
    thin_ratio: float = 0.5,
) -> DataFrame:
    """Compare each trading day's deduplicated tick count with the median of the symbol's previous trading days."""
    counts = deduplicate_ticks(ticks).groupBy(*DAY_KEY).agg(count("*").alias("rows"))
    lookback_window = (
        Window.partitionBy("symbol").orderBy("date").rowsBetween(-lookback_days, -1)
    )
    return (
        with_trading_flag(counts, holidays)
        .filter("is_trading_day")
        .withColumn("earlier", collect_list("rows").over(lookback_window))
        .withColumn(
            "baseline",
            when(size("earlier") >= min_history_days, array_median("earlier")),
        )
        .withColumn("ratio", try_divide("rows", "baseline"))
        .withColumn("is_thin", coalesce(col("ratio") < thin_ratio, lit(False)))
        .select(*DAY_KEY, "rows", "baseline", "ratio", "is_thin")
    )
