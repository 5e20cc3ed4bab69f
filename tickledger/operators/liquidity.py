"""Liquidity metrics: trading activity, spreads and quote frequency."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    map_from_entries,
    percentile_approx,
    struct,
    unix_seconds,
    weekday,
    when,
    xxhash64,
)

from tickledger.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    millis_between,
    period_index,
    utc_date,
    utc_hour,
)
from tickledger.functions.quotes import is_finite, spread, spread_points, total_volume
from tickledger.limits import PIPS_PER_UNIT
from tickledger.operators.bars import ohlc_aggs, ohlc_rollup_aggs
from tickledger.operators.calendar import with_calendar
from tickledger.operators.day_layout import split_days
from tickledger.operators.runs import merge_runs
from tickledger.operators.timeline import with_time_window_columns
from tickledger.schemas import DAY_KEY

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
_CLIPPED_SCHEMA = (
    "ticks bigint, kept bigint, rounds int, mean_points double, limit_points double"
)


def _aggregate_by_hour(ticks: DataFrame) -> DataFrame:
    spread_pips = spread() * PIPS_PER_UNIT
    return ticks.groupBy(*DAY_KEY, utc_hour("timestamp_utc").alias("hour")).agg(
        F.count("*").alias("ticks"),
        F.sum(spread_pips).alias("spread_pips"),
        F.max(spread_pips).alias("max_spread_pips"),
        F.sum(total_volume()).alias("volume"),
    )


def build_weekly_profile(ticks: DataFrame) -> DataFrame:
    """Aggregate tick counts, spread and volume by symbol, weekday (Monday is 0) and UTC hour."""
    return (
        _aggregate_by_hour(ticks)
        .groupBy("symbol", weekday("date").alias("day_of_week"), "hour")
        .agg(
            expr("sum(ticks) AS ticks"),
            expr("count(*) AS days"),
            expr("avg(ticks) AS ticks_per_day"),
            expr("sum(spread_pips) / sum(ticks) AS mean_spread_pips"),
            expr("max(max_spread_pips) AS max_spread_pips"),
            expr("sum(volume) / sum(ticks) AS mean_volume"),
        )
        .withColumn(
            "tick_share",
            col("ticks") / F.sum("ticks").over(Window.partitionBy("symbol")),
        )
    )


def summarize_liquidity_by_day_type(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Activity and spread on weekends, holidays and days outside the calendar, against ordinary days."""
    day_type = (
        when(isnull("is_weekend"), "unknown")
        .when(col("is_weekend"), "weekend")
        .when(col("is_us_holiday"), "holiday")
        .otherwise("ordinary")
    )
    baseline = expr("max(if(day_type = 'ordinary', ticks_per_hour, NULL))").over(
        Window.partitionBy("symbol")
    )
    return (
        with_calendar(_aggregate_by_hour(ticks), calendar)
        .groupBy("symbol", day_type.alias("day_type"))
        .agg(
            expr("count(DISTINCT date) AS days"),
            expr("count(*) AS active_hours"),
            expr("sum(ticks) AS ticks"),
            expr("avg(ticks) AS ticks_per_hour"),
            expr("sum(spread_pips) / sum(ticks) AS mean_spread_pips"),
        )
        .withColumn("relative_activity", col("ticks_per_hour") / baseline)
    )


def sessionize_ticks(ticks: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Group ticks into sessions, starting a new session after a gap of at least `gap_seconds`.

    Ticks in the same time bucket of that length always share a session, so they are pre-aggregated.
    """
    buckets = ticks.groupBy(*DAY_KEY, period_index("timestamp_utc", gap_seconds)).agg(
        F.min("timestamp_utc").alias("session_start"),
        F.max("timestamp_utc").alias("session_end"),
        *ohlc_aggs(),
    )
    gap_micros = gap_seconds * MICROS_PER_SECOND
    sessions = merge_runs(
        [buckets],
        block=["date"],
        order=["session_start"],
        continues=lambda lag: micros_between(lag("session_end"), "session_start")
        < gap_micros,
        merged={
            "session_start": F.min("session_start"),
            "session_end": F.max("session_end"),
            **ohlc_rollup_aggs("session_start"),
        },
    )
    return sessions.selectExpr(
        "symbol",
        "session_start",
        "session_end",
        "ticks",
        "close - open AS price_change",
        "high - low AS price_range",
    )


def compute_spread_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute spread quantiles in points per symbol and day, plus a per-symbol rollup with a null date.

    Valid spreads have at most a few thousand distinct values, so an exact histogram is smaller than a sketch.
    """
    histogram = ticks.groupBy(*DAY_KEY, spread_points().alias("points")).count()
    grouped = histogram.groupingSets(
        [[*DAY_KEY, "points"], ["symbol", "points"]], *DAY_KEY, "points"
    )
    window = Window.partitionBy(*DAY_KEY)
    return (
        grouped.agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "ticks": F.sum("count").over(window),
                "reached": F.sum("count").over(window.orderBy("points")),
            }
        )
        .groupBy(*DAY_KEY, "ticks")
        .agg(
            *(
                expr(f"min(points) FILTER (WHERE reached * 100 >= ticks * {p}) AS p{p}")
                for p in percentiles
            )
        )
    )


def compute_interarrival_quantiles(
    ticks: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Summarize the gaps between each day's distinct timestamps, by symbol and the UTC hour in which they end.

    Quantiles come from a mergeable sketch whose rank error is at most 1 / `accuracy`. Prices are ignored.
    """
    timestamp = col("timestamp_utc")

    def build_lag(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(timestamp).over(window)}

    day_split = split_days(
        ticks.select(*DAY_KEY, timestamp), where=utc_date(timestamp) == col("date")
    )
    lagged = day_split.then(
        lambda df: df.withColumns(
            build_lag(Window.partitionBy(*DAY_KEY).orderBy(timestamp))
        ),
        spread=lambda df: with_time_window_columns(
            df.distinct(), "timestamp_utc", build_lag, before=0, block=MINUTE
        ),
    ).together()
    gap_ms = millis_between("previous", "timestamp_utc")
    quantiles = percentile_approx(gap_ms, [0.5, 0.99], accuracy)
    return (
        lagged.filter(
            (col("previous") < timestamp) & (utc_date("previous") == col("date"))
        )
        .groupBy("symbol", utc_hour("timestamp_utc").alias("hour"))
        .agg(
            F.count("*").alias("gaps"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p99_ms"),
            F.max(gap_ms).alias("max_ms"),
        )
    )


def estimate_distinct_activity(df: DataFrame) -> DataFrame:
    """Estimate distinct seconds and bids per symbol and week, plus a per-symbol rollup with a null week.

    The input is scanned once. Only the weekly HyperLogLog sketches are shuffled, and their union gives the total.
    """
    day = utc_date("timestamp_utc")
    metrics = {
        "active_seconds": unix_seconds("timestamp_utc"),
        "bid_levels": when(is_finite("bid"), xxhash64("bid")),
    }
    weekly_sketches = (
        df.filter("timestamp_utc IS NOT NULL")
        .groupBy("symbol", date_sub(day, weekday(day)).alias("week_start"))
        .agg(
            F.count("*").alias("rows"),
            *(
                hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in metrics.items()
            ),
        )
    )
    return weekly_sketches.groupingSets(
        [["symbol", "week_start"], ["symbol"]], "symbol", "week_start"
    ).agg(
        F.sum("rows").alias("rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
    )


def fit_spread_limits(ticks: DataFrame, n_sigma: int = 4) -> DataFrame:
    """Fit a spread limit per symbol and UTC hour by sigma clipping until no outliers remain.

    Clipping runs on each group's histogram, whose size is bounded by the widest valid spread.
    """

    @arrow_udf(_CLIPPED_SCHEMA)
    def clip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for histograms in batches:
            yield pa.array(
                [
                    _sigma_clip_histogram(dict(entries), n_sigma)
                    for entries in histograms.to_pylist()
                ]
            )

    counts = ticks.groupBy(
        "symbol",
        utc_hour("timestamp_utc").alias("hour"),
        spread_points().alias("points"),
    ).count()
    histogram = map_from_entries(collect_list(struct("points", "count")))
    return (
        counts.groupBy("symbol", "hour")
        .agg(clip(histogram).alias("result"))
        .select("symbol", "hour", "result.*")
    )


def _sigma_clip_histogram(counts: dict[int, int], n_sigma: int) -> dict[str, float]:
    """Sigma-clip a histogram using integer arithmetic, so rounding never drops a value exactly at the limit."""
    tick_count, iterations = sum(counts.values()), 0
    while True:
        n = sum(counts.values())
        total = sum(value * count for value, count in counts.items())
        scaled_variance = (
            n * sum(value * value * count for value, count in counts.items())
            - total * total
        )
        inliers = {
            v: count
            for v, count in counts.items()
            if (n * v - total) ** 2 <= n_sigma**2 * scaled_variance
        }
        if len(inliers) == len(counts):
            limit = (total + n_sigma * math.sqrt(scaled_variance)) / n
            return {
                "ticks": tick_count,
                "kept": n,
                "rounds": iterations,
                "mean_points": total / n,
                "limit_points": limit,
            }
        counts, iterations = inliers, iterations + 1
