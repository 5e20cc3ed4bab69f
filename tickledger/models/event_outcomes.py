"""Predict which market events are followed by a sustained price move."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tickledger.functions.clock import HOUR, hour_start, period_index, seconds_between
from tickledger.limits import DEFAULT_THRESHOLDS, PIPS_PER_UNIT, EventThresholds
from tickledger.models import supervised
from tickledger.operators.events import (
    EVENT_TYPES,
    explode_triggered_events,
    forward_price_change,
    step_from_previous,
)
from tickledger.operators.timeline import with_time_window_columns, trailing_frame
from tickledger.schemas import DAY_KEY
from tickledger.sources.releases import VersionedOutput
from tickledger.workspace import materialize

BAR_COLUMNS = (*DAY_KEY, "ts_second", "ticks", "close", "max_spread")

# Lookbacks in quoted hours, excluding the event's hour. They capture the current session and the symbol's baseline.
_LOOKBACK_HOURS = (3, 48)
_HISTORY_FEATURES = tuple(
    f"{measure}_{hours}"
    for measure in ("range", "activity")
    for hours in _LOOKBACK_HOURS
)
_EVENT_TIME_FEATURES = (
    "change_size",
    "pause_size",
    "spread_size",
    "bar_activity",
    "recent_activity",
    "recent_range",
)
_EVENT_TYPE_FEATURES = tuple(f"is_{event_type}" for event_type in EVENT_TYPES)
FEATURES = (
    *_EVENT_TYPE_FEATURES,
    *_EVENT_TIME_FEATURES,
    *_HISTORY_FEATURES,
    *supervised.TIME_OF_DAY_FEATURES,
)
FEATURE_SETS = (
    FEATURES,
    (*_EVENT_TYPE_FEATURES, *_EVENT_TIME_FEATURES, *_HISTORY_FEATURES),
    (*_EVENT_TYPE_FEATURES, *_EVENT_TIME_FEATURES),
)


def _log_pips(price_diff: Column) -> Column:
    return log1p(F.abs(price_diff) * PIPS_PER_UNIT)


def _build_history_features(bars: DataFrame) -> DataFrame:
    """Compute `_HISTORY_FEATURES` per symbol and quoted `hour` from the preceding hours; 0 for the first hour."""
    hourly = bars.groupBy("symbol", period_index("ts_second", HOUR).alias("hour")).agg(
        _log_pips(F.max("close") - F.min("close")).alias("range"),
        log(count("*")).alias("activity"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    means = (
        avg(measure).over(symbol_window.rowsBetween(-hours, -1))
        for measure in ("range", "activity")
        for hours in _LOOKBACK_HOURS
    )
    return hourly.select(
        "symbol",
        "hour",
        *(zeroifnull(mean).alias(name) for name, mean in zip(_HISTORY_FEATURES, means)),
    )


def build_event_features(
    bars: DataFrame,
    thresholds: EventThresholds = DEFAULT_THRESHOLDS,
    short_horizon: int = 60,
    later: int = 300,
    min_pips: float = 1.0,
) -> DataFrame:
    """Return each market event with its features as of the event time and the `lasted` label.

    `lasted` is true if the price is at least `min_pips` away, in the same direction, both `short_horizon` and
    `later` seconds after the event. It is null if the symbol's bars end before the outcome is known.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = trailing_frame(window, short_horizon)
        return {
            **step_from_previous(window),
            "recent_activity": log(F.sum("ticks").over(trailing_window)),
            "recent_range": _log_pips(
                F.max("close").over(trailing_window)
                - F.min("close").over(trailing_window)
            ),
            "first_pips": F.round(
                forward_price_change(window, short_horizon) * PIPS_PER_UNIT, 6
            ),
            "move_pips": F.round(
                forward_price_change(window, later) * PIPS_PER_UNIT, 6
            ),
        }

    projected_bars = bars.select(*BAR_COLUMNS)
    windowed_bars = with_time_window_columns(
        projected_bars,
        "ts_second",
        build_window_columns,
        before=short_horizon,
        after=later,
    )
    move_columns = ("first_pips", "move_pips")
    is_sustained = (least(*move_columns) >= min_pips) | (
        greatest(*move_columns) <= -min_pips
    )
    derived_columns = {
        **{
            f"is_{event_type}": (col("event_type") == event_type).cast("double")
            for event_type in EVENT_TYPES
        },
        "change_size": _log_pips(zeroifnull("change")),
        "pause_size": log1p(zeroifnull("pause")),
        "spread_size": _log_pips(col("max_spread")),
        "bar_activity": log("ticks"),
        **supervised.encode_time_of_day("ts_second"),
        "hour": period_index("ts_second", HOUR),
        "lasted": when(isnotnull("move_pips"), is_sustained),
    }
    events = explode_triggered_events(
        windowed_bars, thresholds, *windowed_bars.columns
    ).withColumns(derived_columns)
    enriched_events = events.join(
        _build_history_features(projected_bars), ["symbol", "hour"]
    )
    return enriched_events.select(
        *DAY_KEY,
        "ts_second",
        "event_type",
        "magnitude",
        "move_pips",
        "lasted",
        *FEATURES,
    )


def score_events(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict `p_lasting`, the probability of a sustained move, for each row from `build_event_features`."""
    return supervised.with_probability(model, features_df, "p_lasting").drop(
        "date", *FEATURES
    )


def train_event_outcomes(
    bars: DataFrame, test_from: dt.date, releases: VersionedOutput, later: int = 300
) -> supervised.Evaluation:
    """Train on events with outcomes known before `test_from`, evaluate from that date on, and publish the model."""
    examples = materialize(
        build_event_features(bars, later=later).filter("lasted IS NOT NULL")
    )
    training = examples.filter(
        seconds_between("ts_second", hour_start(lit(test_from))) > later
    )
    model = supervised.fit_best_classifier(training, FEATURE_SETS, "lasted")
    scored = score_events(model, examples.filter(col("date") >= test_from))
    evaluation = supervised.evaluate_classifier(training, scored, "lasted", "p_lasting")
    return supervised.store_model(model, evaluation, releases)
