"""Liquidity queries: quote activity, spread statistics and the thresholds derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import liquidity
from tickledger.operators.keyed import union_all
from tickledger.plans import inputs


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tick count, spread and volume by symbol, day of week and hour."""
    return liquidity.build_weekly_profile(inputs.read_valid_ticks(spark, data_dir))


def day_type_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare liquidity on weekends and holidays with regular trading days."""
    return liquidity.summarize_liquidity_by_day_type(
        inputs.read_valid_ticks(spark, data_dir), inputs.calendar(spark, data_dir)
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks with a 30-second inactivity gap and return each session's tick count and price change."""
    return liquidity.sessionize_ticks(inputs.read_valid_ticks(spark, data_dir))


def clipped_spread_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spread limit per symbol and hour of day: the mean plus four standard deviations, excluding outliers."""
    return liquidity.fit_spread_limits(inputs.read_valid_ticks(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail spread quantiles per symbol and day, with a rollup per symbol."""
    return liquidity.compute_spread_quantiles(inputs.read_valid_ticks(spark, data_dir))


def approx_tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick inter-arrival time quantiles by hour of day, for tuning the feed-gap threshold."""
    return liquidity.compute_interarrival_quantiles(inputs.ticks(spark, data_dir))


def approx_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active seconds and price levels across archives and daily files, per week and overall."""
    source_dfs = inputs.ticks(spark, data_dir), inputs.archive(spark, data_dir)
    return liquidity.estimate_distinct_activity(
        union_all(df.select("symbol", "timestamp_utc", "bid") for df in source_dfs)
    )
