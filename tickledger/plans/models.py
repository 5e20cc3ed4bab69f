"""Model queries: forecasting, clustering, regime detection and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.models import (
    day_profiles,
    event_outcomes,
    garch,
    hourly_range,
    next_move,
    regimes,
    unusual_hours,
)
from tickledger.operators.bars import get_minute_closes
from tickledger.operators.volatility import compute_minute_returns
from tickledger.plans import inputs
from tickledger.workspace import materialize


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next price move is up, for each second of the held-out days."""
    model_output = inputs.create_versioned_output(spark, "model")
    return next_move.train_direction(
        inputs.read_valid_ticks(spark, data_dir), inputs.TEST_FROM, model_output
    ).scored


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each day's price move forecasts using a model fitted on the symbol's earlier days."""
    return next_move.walk_forward(
        next_move.compute_second_moves(inputs.read_valid_ticks(spark, data_dir))
    )


def hourly_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual price range for each hour of the held-out days."""
    model_output = inputs.create_versioned_output(spark, "model")
    return hourly_range.train_range(
        inputs.read_valid_ticks(spark, data_dir), inputs.TEST_FROM, model_output
    ).scored


def event_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a sustained one-pip price move for each event of the held-out days."""
    bars = materialize(
        inputs.seconds(spark, data_dir).select(*event_outcomes.BAR_COLUMNS)
    )
    return event_outcomes.train_event_outcomes(
        bars, inputs.TEST_FROM, inputs.create_versioned_output(spark, "model")
    ).scored


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol to estimate the impact (alpha) and persistence (beta) of volatility shocks."""
    return garch.fit_garch(
        compute_minute_returns(
            get_minute_closes(inputs.read_valid_ticks(spark, data_dir))
        )
    )


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days into four clusters by hourly activity profile, such as full days, short sessions and outages."""
    profiles = day_profiles.build_hourly_profiles(inputs.ticks(spark, data_dir))
    return day_profiles.cluster_days(
        profiles, inputs.create_versioned_output(spark, "clusters")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute that has quotes as calm, active or stressed using a hidden Markov model."""
    return regimes.train_regimes(
        inputs.read_valid_ticks(spark, data_dir),
        inputs.create_versioned_output(spark, "model"),
    )


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trading hours that pass validation by anomaly score, relative to the symbol's typical hours."""
    ticks = inputs.ticks(spark, data_dir)
    holidays = inputs.holidays(spark, data_dir)
    return unusual_hours.score_hours(
        unusual_hours.aggregate_clean_trading_hours(ticks, holidays)
    )
