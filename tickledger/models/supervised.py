"""Shared helpers for training, saving and applying the linear forecasting models."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, count, count_if, explode, lit, sin

from tickledger.functions.clock import utc_hour
from tickledger.functions.statistics import clamp, log_loss
from tickledger.sources.day_store import collect_distinct_dates
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import write_metrics

TIME_OF_DAY_FEATURES = ("day_sine", "day_cosine", "half_day_sine", "half_day_cosine")

_RIDGE_PENALTY = 0.001
_TOLERANCE = 0.001
_MIN_PROBABILITY = 1e-6
_VALIDATION_FRACTION = 0.2


@dataclass(frozen=True)
class Evaluation:
    """The scored test set with model and baseline errors. Both errors are None if the test set is empty."""

    scored: DataFrame
    metric: str
    model_error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        return (
            f"held-out {self.metric} {self.model_error}, baseline {self.baseline_error}"
        )


def encode_time_of_day(timestamp_col: str) -> dict[str, Column]:
    """Encode the hour as cyclical `TIME_OF_DAY_FEATURES`, so a linear model can capture trading session patterns."""
    angle = utc_hour(timestamp_col) * (math.tau / 24)
    return dict(
        zip(
            TIME_OF_DAY_FEATURES,
            (sin(angle), cos(angle), sin(2 * angle), cos(2 * angle)),
        )
    )


def fit_classifier(
    training: DataFrame, features: Sequence[str], outcome: str
) -> PipelineModel:
    """Fit a logistic regression for the boolean column `outcome`. Newton's method takes about five data passes."""
    return _fit_pipeline(
        "binomial",
        training,
        features,
        col(outcome).cast("double"),
        neutral_labels=[0.0, 1.0],
    )


def fit_regression(
    training: DataFrame, features: Sequence[str], target: Column
) -> PipelineModel:
    """Fit a ridge regression for `target` in a single pass over the data."""
    return _fit_pipeline(
        "gaussian", training, features, target, neutral_labels=[-1.0, 1.0]
    )


def _fit_pipeline(
    family: str,
    training: DataFrame,
    features: Sequence[str],
    label: Column,
    neutral_labels: list[float],
) -> PipelineModel:
    # Two rows with all-zero features and opposite labels act as a weak prior, so any training set can be fitted.
    one_row = training.sparkSession.range(1, numPartitions=1)
    prior = one_row.select(*(lit(0.0) for _ in features), explode(lit(neutral_labels)))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=_TOLERANCE
        ),
    ]
    return Pipeline(stages=stages).fit(
        training.select(*features, label.alias("label")).union(prior)
    )


def select_features(
    training: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    fit: Callable[[DataFrame, Sequence[str]], PipelineModel],
    error: Column,
) -> Sequence[str]:
    """Return the feature set with the lowest aggregate `error` on a chronological validation split.

    The last 20% of training dates are used for validation and the rest for fitting, so test data cannot leak into
    the selection. With fewer than two dates, the first feature set is returned.
    """
    dates = sorted(collect_distinct_dates(training))
    if len(dates) < 2:
        return feature_sets[0]
    is_train = col("date") < dates[-math.ceil(len(dates) * _VALIDATION_FRACTION)]

    @inheritable_thread_target(training.sparkSession)
    def compute_validation_error(features: Sequence[str]) -> float:
        return (
            fit(training.filter(is_train), features)
            .transform(training.filter(~is_train))
            .agg(error)
            .first()[0]
        )

    with ThreadPoolExecutor(len(feature_sets)) as pool:
        errors = list(pool.map(compute_validation_error, feature_sets))
    return feature_sets[errors.index(min(errors))]


def fit_best_classifier(
    training: DataFrame, feature_sets: Sequence[Sequence[str]], outcome: str
) -> PipelineModel:
    """Run `fit_classifier` with the feature set that `select_features` picks by log loss."""
    error = log_loss(
        outcome, clamp(col("prediction"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    )
    fit = partial(fit_classifier, outcome=outcome)
    return fit(training, select_features(training, feature_sets, fit, error))


def with_probability(
    model: PipelineModel, examples: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability as `output_col`, clamped to lie strictly between 0 and 1."""
    probability = clamp(col("prediction"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return model.transform(examples).select(
        *examples.columns, probability.alias(output_col)
    )


def evaluate(
    scored: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> Evaluation:
    """Aggregate the model and baseline errors over the scored examples."""
    return Evaluation(scored, metric, *scored.agg(model_error, baseline_error).first())


def evaluate_classifier(
    training: DataFrame, scored: DataFrame, outcome: str, probability_col: str
) -> Evaluation:
    """Compare test log loss with a baseline that always predicts the smoothed base rate of the training set."""
    base_rate = training.agg((count_if(outcome) + 1) / (count("*") + 2)).first()[0]
    return evaluate(
        scored,
        "log loss",
        log_loss(outcome, col(probability_col)),
        log_loss(outcome, lit(base_rate)),
    )


def store_model(
    model: PipelineModel, evaluation: Evaluation, releases: VersionedOutput
) -> Evaluation:
    """Publish a fitted model with its features and test errors in `evaluation.json`, and return `evaluation`."""
    metrics = {
        name: value for name, value in vars(evaluation).items() if name != "scored"
    }
    with releases.publish() as release_dir:
        model.save(release_dir.path)
        write_metrics(
            release_dir / "evaluation.json",
            features=model.stages[0].getInputCols(),
            **metrics,
        )
    return evaluation


def load_model(releases: VersionedOutput) -> PipelineModel:
    """Load the latest published model to score new data without retraining."""
    return PipelineModel.load(releases.current().path)
