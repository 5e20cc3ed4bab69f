"""Rank hours that pass the validation rules by how anomalous they are for their symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_and,
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    median,
    pmod,
    row_number,
    sqrt,
    when,
)

from tickledger.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from tickledger.functions.quotes import is_valid_tick, mid, spread, total_volume
from tickledger.limits import DEFAULT_LIMITS, PIPS_PER_UNIT, QuoteLimits
from tickledger.operators.calendar import with_trading_flag
from tickledger.operators.cleaning import deduplicate_ticks
from tickledger.schemas import DAY_KEY

MEASURES = ("ticks", "quoted_minutes", "spread_pips", "range_pips", "mean_volume")

# Makes a median absolute deviation (MAD) comparable with a standard deviation.
_MAD_TO_SIGMA = 1.4826
# Measures are log-transformed, so this floor keeps a change of about 10% from scoring as anomalous.
_MIN_SCALE = 0.1


def aggregate_clean_trading_hours(
    ticks: DataFrame, holidays: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute `MEASURES` for each trading-day hour in which no tick has a validation error or warning."""
    passes_checks = coalesce(
        is_valid_tick(limits) & (spread() <= limits.elevated_spread), lit(False)
    )
    minute = pmod(period_index("timestamp_utc", MINUTE), 60).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("bigint"), minute)
    deduplicated = deduplicate_ticks(
        ticks.filter(utc_date("timestamp_utc") == col("date"))
    )
    hourly = deduplicated.groupBy(
        *DAY_KEY, period_start("timestamp_utc", HOUR).alias("hour_start")
    ).agg(
        bool_and(passes_checks).alias("passes"),
        count("*").alias("ticks"),
        bit_count(bit_or(minute_bit)).alias("quoted_minutes"),
        (avg(spread()) * PIPS_PER_UNIT).alias("spread_pips"),
        ((F.max(mid()) - F.min(mid())) * PIPS_PER_UNIT).alias("range_pips"),
        avg(total_volume()).alias("mean_volume"),
    )
    clean_hours = with_trading_flag(hourly, holidays).filter(
        "passes AND is_trading_day"
    )
    return clean_hours.select("symbol", "hour_start", *MEASURES)


def score_hours(hourly: DataFrame, min_days: int = 5) -> DataFrame:
    """Add each hour's anomaly `score`, its `rank` within the symbol, and the top contributing `reason`.

    The baseline is the symbol's median for that hour of day, or its overall median if that hour has fewer than
    `min_days` observations. The score is the Euclidean norm of the robust z-scores, scaled by the symbol's MAD.
    Medians keep outliers from shifting the baseline. Window partitions are small: at most 8,784 rows a year.
    """
    symbol_window = Window.partitionBy("symbol")
    same_hour_window = Window.partitionBy("symbol", utc_hour("hour_start"))
    has_enough_days = count("*").over(same_hour_window) >= min_days
    overall_medians, deviations, z_scores = {}, {}, {}
    for measure in MEASURES:
        name, log_value = f"z_{measure}", log1p(measure)
        overall_medians[name] = median(log_value).over(symbol_window)
        deviations[name] = log_value - when(
            has_enough_days, median(log_value).over(same_hour_window)
        ).otherwise(col(name))
        z_scores[name] = col(name) / greatest(
            median(F.abs(name)).over(symbol_window) * _MAD_TO_SIGMA, lit(_MIN_SCALE)
        )

    reasons = [
        expr(
            f"struct(abs(z_{name}) AS size, if(z_{name} < 0, 'low_{name}', 'high_{name}') AS reason)"
        )
        for name in MEASURES
    ]
    return (
        hourly.withColumns(overall_medians)
        .withColumns(deviations)
        .withColumns(z_scores)
        .withColumn("score", sqrt(sum(F.pow(name, 2) for name in z_scores)))
        .withColumn("reason", when(col("score") > 0, greatest(*reasons)["reason"]))
        .withColumn(
            "rank",
            row_number().over(
                symbol_window.orderBy(F.round("score", 9).desc(), "hour_start")
            ),
        )
        .select("symbol", "hour_start", "rank", "score", "reason", *MEASURES)
    )
