"""Predict the next per-second price move from recent moves and quoted volume imbalance."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tickledger.functions.clock import truncate_to_second, seconds_between
from tickledger.functions.quotes import level, volume_imbalance
from tickledger.functions.statistics import signed_log
from tickledger.models import supervised
from tickledger.operators.bars import first_tick_value, last_tick_value
from tickledger.schemas import DAY_KEY
from tickledger.sources.releases import VersionedOutput
from tickledger.workspace import materialize

_SIZES = ("imbalance", "mean_imbalance")
_MOVES = ("last_direction", "last_size", "inner_size")
FEATURE_SETS = ((*_SIZES, *_MOVES), _SIZES, _MOVES)


def compute_second_moves(ticks: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Return per-second price levels with the change from the previous bar (`last_move`) and to the next (`next_move`).

    A move is null unless the adjacent bar is on the same date and within `max_gap_seconds`.
    """
    price, imbalance = level(), volume_imbalance()
    bars = ticks.groupBy(
        *DAY_KEY, truncate_to_second("timestamp_utc").alias("ts_second")
    ).agg(
        last_tick_value(price).alias("level"),
        first_tick_value(price).alias("first_level"),
        last_tick_value(imbalance).alias("imbalance"),
        avg(imbalance).alias("mean_imbalance"),
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("ts_second")
    previous_within_gap = (
        seconds_between(lag("ts_second").over(day_window), "ts_second")
        <= max_gap_seconds
    )
    next_within_gap = (
        seconds_between("ts_second", lead("ts_second").over(day_window))
        <= max_gap_seconds
    )
    return bars.withColumns(
        {
            "last_move": when(
                previous_within_gap, col("level") - lag("level").over(day_window)
            ),
            "next_move": when(
                next_within_gap, lead("level").over(day_window) - col("level")
            ),
        }
    )


def build_direction_features(moves: DataFrame) -> DataFrame:
    """Build features as of the end of each second, plus the `went_up` label (null if the next move is 0 or null)."""
    last_move = zeroifnull("last_move")
    return moves.select(
        *DAY_KEY,
        "ts_second",
        expr("nullif(next_move, 0) > 0 AS went_up"),
        "imbalance",
        "mean_imbalance",
        signum(last_move).alias("last_direction"),
        signed_log(last_move).alias("last_size"),
        signed_log(expr("level - first_level")).alias("inner_size"),
    )


def score_direction(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict `p_up`, the probability that the next move is up, for each row from `build_direction_features`."""
    return supervised.with_probability(model, features_df, "p_up").select(
        "symbol", "ts_second", "went_up", "p_up"
    )


def train_direction(
    ticks: DataFrame, test_from: dt.date, releases: VersionedOutput
) -> supervised.Evaluation:
    """Train the direction classifier on dates before `test_from`, evaluate on the rest, and publish the model."""
    examples = materialize(
        build_direction_features(compute_second_moves(ticks)).filter(
            "went_up IS NOT NULL"
        )
    )
    training = examples.filter(col("date") < test_from)
    model = supervised.fit_best_classifier(training, FEATURE_SETS, "went_up")
    scored = score_direction(model, examples.filter(col("date") >= test_from))
    return supervised.store_model(
        model,
        supervised.evaluate_classifier(training, scored, "went_up", "p_up"),
        releases,
    )


def walk_forward(
    moves: DataFrame, min_train_count: int = 20, ridge_penalty: float = 1.0
) -> DataFrame:
    """For each symbol and day, regress the next move (y) on the last move (x) and imbalance (z) using earlier days.

    The coefficients and error depend only on sums of products, so no training loop is needed. Each day is aggregated
    once, cumulative sums cover its expanding training window, and the two normal equations are solved in closed form.
    """
    examples = moves.filter(
        "last_move IS NOT NULL AND next_move IS NOT NULL"
    ).selectExpr(
        *DAY_KEY, "double(last_move) AS x", "imbalance AS z", "double(next_move) AS y"
    )
    products = ("xx", "xz", "zz", "xy", "zy", "yy")
    daily_sums = examples.groupBy(*DAY_KEY).agg(
        count("*").alias("test_count"),
        *(expr(f"sum({a} * {b}) AS {a}{b}") for a, b in products),
    )
    training_window = (
        Window.partitionBy("symbol")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    xx, xz, zz, xy, zy, _ = (
        F.sum(product).over(training_window) for product in products
    )
    determinant = (xx + ridge_penalty) * (zz + ridge_penalty) - xz * xz
    fitted = daily_sums.withColumns(
        {
            "train_count": F.sum("test_count").over(training_window),
            "weight_x": try_divide((zz + ridge_penalty) * xy - xz * zy, determinant),
            "weight_z": try_divide((xx + ridge_penalty) * zy - xz * xy, determinant),
        }
    )
    squared_error = expr(
        "yy - 2 * (weight_x * xy + weight_z * zy)"
        " + weight_x * weight_x * xx + 2 * weight_x * weight_z * xz + weight_z * weight_z * zz"
    )
    return fitted.filter(col("train_count") >= min_train_count).select(
        *DAY_KEY,
        "train_count",
        "test_count",
        "weight_x",
        "weight_z",
        sqrt(F.abs(squared_error) / col("test_count")).alias("rmse"),
        expr("sqrt(yy / test_count) AS baseline_rmse"),
    )
