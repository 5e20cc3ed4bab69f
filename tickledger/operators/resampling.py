"""Resampling of irregular quotes to fixed intervals.

These operators avoid joining quotes to a time grid. They look up each quote's next timestamp with `lead`, then
explode the quote into the grid points at which it is in effect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tickledger.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    millis_between,
    period_index,
    seconds_between,
)
from tickledger.functions.quotes import mid, spread
from tickledger.operators.bars import last_quote
from tickledger.operators.timeline import with_time_window_columns
from tickledger.schemas import DAY_KEY


def _with_next_timestamp(df: DataFrame, time_col: str) -> DataFrame:
    return with_time_window_columns(
        df, time_col, lambda window: {"next": lead(time_col).over(window)}, after=0
    )


def forward_fill_seconds(bars: DataFrame, max_age: int = 10) -> DataFrame:
    """Forward-fill each second's last quote for up to `max_age` seconds, stopping at the symbol's last bar."""
    fill_seconds = least(
        zeroifnull(seconds_between("ts_second", "next") - 1), lit(max_age)
    ).cast("int")
    age = col("age_seconds")
    return (
        _with_next_timestamp(
            bars.select("symbol", "ts_second", "last_bid", "last_ask", "ticks"),
            "ts_second",
        )
        .withColumn("age_seconds", explode(sequence(lit(0), fill_seconds)))
        .select(
            "symbol",
            timestamp_seconds(unix_seconds("ts_second") + age).alias("ts_second"),
            col("last_bid").alias("bid"),
            col("last_ask").alias("ask"),
            age,
            when(age == 0, col("ticks")).otherwise(0).alias("ticks"),
        )
    )


def sample_asof_quotes(
    ticks: DataFrame, interval_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Sample the as-of quote at each multiple of `interval_seconds` in a symbol's history, with no staleness limit."""
    step = interval_seconds * MICROS_PER_SECOND
    micros = unix_micros("timestamp_utc")
    bucket_end = timestamp_micros(micros + pmod(-micros, step)).alias("due")
    last_quotes = ticks.groupBy("symbol", bucket_end).agg(last_quote().alias("last"))
    quotes = last_quotes.selectExpr(
        "symbol", "due", "last.timestamp_utc AS quote_ts", "last.bid", "last.ask"
    )
    last_snapshot_micros = coalesce(unix_micros("next") - step, unix_micros("due"))
    snapshot_ts = timestamp_micros("at")
    return (
        _with_next_timestamp(quotes, "due")
        .filter("next IS NOT NULL OR quote_ts = due")
        .withColumn(
            "at", explode(sequence(unix_micros("due"), last_snapshot_micros, lit(step)))
        )
        .select(
            "symbol",
            snapshot_ts.alias("snapshot_ts"),
            "quote_ts",
            "bid",
            "ask",
            millis_between("quote_ts", snapshot_ts).alias("age_ms"),
        )
    )


def compute_hourly_time_weighted_averages(
    ticks: DataFrame, max_age: int = MINUTE
) -> DataFrame:
    """Compute hourly time-weighted mid and spread. Each quote lasts until the next, capped at `max_age` seconds.

    Durations are computed within each hour. Only an hour's last quote needs the first timestamp of the next
    non-empty hour, and its duration is then split across the hours it spans.
    """
    max_age_micros = max_age * MICROS_PER_SECOND
    hour_micros = HOUR * MICROS_PER_SECOND
    start, hour = col("since"), col("hour")
    quotes = ticks.groupBy(*DAY_KEY, "timestamp_utc").agg(
        max_by(mid(), "tick_id").alias("mid"),
        max_by(spread(), "tick_id").alias("spread"),
        unix_micros("timestamp_utc").alias("since"),
        period_index("timestamp_utc", HOUR).alias("own_hour"),
    )
    gap_micros = (
        lead(start).over(Window.partitionBy(*DAY_KEY, "own_hour").orderBy(start))
        - start
    )
    hourly = (
        quotes.withColumn("stood", least(zeroifnull(gap_micros), lit(max_age_micros)))
        .groupBy(*DAY_KEY, "own_hour")
        .agg(
            expr(
                "struct(sum(stood) AS time, sum(stood * mid) AS mid, sum(stood * spread) AS spread) AS earlier"
            ),
            F.min(start).alias("first"),
            F.max(start).alias("since"),
            max_by("mid", start).alias("mid"),
            max_by("spread", start).alias("spread"),
        )
    )
    end = least(
        lead("first").over(Window.partitionBy("symbol").orderBy("own_hour")),
        start + max_age_micros,
    )
    spanned_hours = sequence(
        "own_hour", period_index(timestamp_micros(col("until") - 1), HOUR)
    )
    covered_micros = expr("sum(stood + zeroifnull(earlier.time))")
    return (
        hourly.withColumn("until", end)
        .withColumn("hour", explode(spanned_hours))
        .withColumn(
            "stood",
            least("until", (hour + 1) * hour_micros)
            - greatest(start, hour * hour_micros),
        )
        .withColumn("earlier", when(hour == col("own_hour"), col("earlier")))
        .groupBy("symbol", timestamp_seconds(hour * HOUR).alias("hour_start"))
        .agg(
            (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
            (expr("sum(stood * mid + zeroifnull(earlier.mid))") / covered_micros).alias(
                "mean_mid"
            ),
            (
                expr("sum(stood * spread + zeroifnull(earlier.spread))")
                / covered_micros
            ).alias("mean_spread"),
        )
    )
