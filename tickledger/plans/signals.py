"""Signal queries: market events, and the features and targets for short-term prediction."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs import stages
from tickledger.operators import events, turning_points, volatility
from tickledger.operators.backtest import backtest
from tickledger.operators.bars import get_minute_closes
from tickledger.plans import inputs


def seconds_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps, feed gaps and wide spreads in the one-second bars, then write and return the events."""
    table = stages.events_table(inputs.output(spark, "events"))
    stages.write_events(inputs.seconds(spark, data_dir), table)
    return table.read().drop("date")


def rolling_second_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-minute and five-minute window statistics for each one-second bar."""
    return events.compute_trailing_stats(inputs.seconds(spark, data_dir))


def forward_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward price change over 1, 10 and 60 seconds for each one-second bar."""
    return events.compute_forward_moves(inputs.seconds(spark, data_dir))


def jump_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether price jumps continue or reverse at horizons of 10, 60 and 300 seconds."""
    return events.measure_jump_follow_through(inputs.seconds(spark, data_dir))


def backtest_jump_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a momentum strategy on five-pip jumps, and return the P&L of each trade net of the spread."""
    return backtest(inputs.read_ordered_ticks(spark, data_dir))


def cusum_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CUSUM events: seconds at which cumulative price drift reaches ten pips, regardless of duration."""
    return turning_points.detect_drift_events(inputs.read_valid_ticks(spark, data_dir))


def directional_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks at which the price has reversed twenty pips from its last high or low."""
    return turning_points.detect_reversals(inputs.read_ordered_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility at one-second, one-minute and five-minute sampling intervals."""
    return volatility.compute_daily_volatility(inputs.seconds(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility per symbol and minute, with a decay factor of 0.94 per return."""
    return volatility.compute_ewma_volatility(
        volatility.compute_minute_returns(
            get_minute_closes(inputs.read_valid_ticks(spark, data_dir))
        )
    )
