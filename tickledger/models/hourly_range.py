"""Forecast the next hour's high-low price range."""

import datetime as dt
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    lag,
    lit,
    log,
    log1p,
)

from tickledger.functions.clock import HOUR, period_start, seconds_between, utc_hour
from tickledger.functions.quotes import mid
from tickledger.limits import PIPS_PER_UNIT
from tickledger.models import supervised
from tickledger.schemas import DAY_KEY
from tickledger.sources.releases import VersionedOutput
from tickledger.workspace import materialize

# Rolling mean lookbacks in quoted hours: the previous hour, a session, a day and a trading week.
_LOOKBACK_HOURS = (1, 6, 24, 120)
_SAME_HOUR_DAYS = 20
_RANGE_FEATURES = tuple(f"range_{hours}" for hours in _LOOKBACK_HOURS)
FEATURES = (
    *_RANGE_FEATURES,
    "range_same_hour",
    "activity_surprise",
    *supervised.TIME_OF_DAY_FEATURES,
)
FEATURE_SETS = (
    FEATURES,
    (*_RANGE_FEATURES, *supervised.TIME_OF_DAY_FEATURES),
    _RANGE_FEATURES,
)


def build_range_features(ticks: DataFrame) -> DataFrame:
    """Return the range and features of each quoted hour that directly follows another.

    Features use data from earlier hours only. Ranges are log-transformed, so the model forecasts a typical range
    and is robust to isolated spikes.
    """
    hourly = ticks.groupBy(
        *DAY_KEY, period_start("timestamp_utc", HOUR).alias("hour_start")
    ).agg(
        log(count("*")).alias("activity"),
        ((F.max(mid()) - F.min(mid())) * PIPS_PER_UNIT).alias("range_pips"),
    )
    # Partitioning by symbol is safe even if ticks are skewed: each symbol has at most 8,784 rows a year.
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    hour_of_day = utc_hour("hour_start")
    same_hour_window = (
        Window.partitionBy("symbol", hour_of_day)
        .orderBy("hour_start")
        .rowsBetween(-_SAME_HOUR_DAYS, -1)
    )
    mean_log_range = avg(log1p("range_pips"))
    baseline_activity = avg("activity").over(
        symbol_window.rowsBetween(-_LOOKBACK_HOURS[-1], -1)
    )
    derived_columns = {
        "pause": seconds_between(lag("hour_start").over(symbol_window), "hour_start"),
        "previous_pips": lag("range_pips").over(symbol_window),
        **{
            f"range_{hours}": mean_log_range.over(symbol_window.rowsBetween(-hours, -1))
            for hours in _LOOKBACK_HOURS
        },
        "activity_surprise": lag("activity").over(symbol_window) - baseline_activity,
        **supervised.encode_time_of_day("hour_start"),
    }
    return (
        hourly.withColumns(derived_columns)
        .withColumn(
            "range_same_hour",
            coalesce(mean_log_range.over(same_hour_window), "range_24"),
        )
        .filter(col("pause") == HOUR)
        .select(*DAY_KEY, "hour_start", "range_pips", "previous_pips", *FEATURES)
    )


def score_range(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict `forecast_pips` for each row from `build_range_features`."""
    forecast = _forecast_pips().alias("forecast_pips")
    return model.transform(features_df).select(
        "symbol", "hour_start", "range_pips", "previous_pips", forecast
    )


def train_range(
    ticks: DataFrame, test_from: dt.date, releases: VersionedOutput
) -> supervised.Evaluation:
    """Train on dates before `test_from`, evaluate on the rest, and publish the model.

    The target is the deviation of an hour's log range from its mean over the previous 24 quoted hours.
    """
    examples = materialize(build_range_features(ticks))
    training = examples.filter(col("date") < test_from)
    fit = partial(
        supervised.fit_regression, target=expr("log1p(range_pips) - range_24")
    )
    mae = avg(F.abs(_forecast_pips() - col("range_pips")))
    model = fit(training, supervised.select_features(training, FEATURE_SETS, fit, mae))
    evaluation = supervised.evaluate(
        score_range(model, examples.filter(col("date") >= test_from)),
        "mean absolute error",
        expr("avg(abs(forecast_pips - range_pips))"),
        expr("avg(abs(previous_pips - range_pips))"),
    )
    return supervised.store_model(model, evaluation, releases)


def _forecast_pips() -> Column:
    return greatest(expm1(expr("range_24 + prediction")), lit(0.0))
