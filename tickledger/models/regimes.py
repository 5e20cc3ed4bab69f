"""Classify minutes as calm, active or stressed with a Gaussian hidden Markov model.

Each minute has two features, standardised per symbol: tick count and *strain*. Strain is the absolute return plus
the mean spread, i.e. the cost of a round-trip trade against the move. *Stressed* is the state with the highest
strain, whether from returns or spreads. Of the other two, *active* has a higher tick count than *calm*.

Each symbol-day is one sequence of at most 1,440 minutes. In every Baum-Welch iteration, tasks compute expected
counts for their own sequences and Spark sums them, so only a few dozen totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    collect_list,
    element_at,
    greatest,
    lag,
    lit,
    log1p,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tickledger.errors import ConvergenceError
from tickledger.functions.clock import MINUTE, period_start, seconds_between
from tickledger.functions.quotes import spread
from tickledger.limits import PIPS_PER_UNIT
from tickledger.operators.bars import ohlc_aggs
from tickledger.operators.keyed import lookup
from tickledger.schemas import DAY_KEY
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import write_parquet
from tickledger.workspace import materialize

REGIMES = ("calm", "active", "stressed")
MEASURE_COLUMNS = ("return_pips", "spread_pips", "ticks")
OBSERVATION_EXPRS = {"strain": "abs(return_pips) + spread_pips", "activity": "ticks"}

_DAYS_PER_CHUNK = 256
# Observations are standardised and partly discrete; a variance floor stops a state collapsing onto a single value.
_MIN_VARIANCE = 0.25
_MIN_SCALE = 0.01


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: start and transition probabilities, and per-state mean and variance of `OBSERVATION_EXPRS`."""

    start: np.ndarray
    transition: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def initial(cls) -> RegimeModel:
        """Return a starting model with high self-transition probabilities and means matching the regime definitions."""
        mean = np.array([[-0.5, -0.7], [0.0, 0.7], [1.7, 0.5]])
        return cls(np.full(3, 1 / 3), 0.1 + 0.7 * np.eye(3), mean, np.ones_like(mean))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> RegimeModel:
        """Run the M-step on summed `expectations`. One pseudo-observation per state keeps unused states defined."""
        start, weight, transition, obs_sum, obs_sq_sum = np.split(
            counts.reshape(3, -1), [1, 2, 5, 7], axis=1
        )
        prior = cls.initial()
        start = start[:, 0] + prior.start
        transition = transition + prior.transition
        mean = (obs_sum + prior.mean) / (weight + 1)
        variance = np.maximum(
            (obs_sq_sum + prior.mean**2 + prior.variance) / (weight + 1) - mean**2,
            _MIN_VARIANCE,
        )
        return cls(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            mean,
            variance,
        )

    def named_in_order(self) -> RegimeModel:
        """Return the model with states ordered as in `REGIMES`: highest strain last, the others by activity."""
        stressed = int(self.mean[:, 0].argmax())
        order = [
            *sorted({0, 1, 2} - {stressed}, key=lambda state: self.mean[state, 1]),
            stressed,
        ]
        transition = self.transition[np.ix_(order, order)]
        return RegimeModel(
            self.start[order], transition, self.mean[order], self.variance[order]
        )

    def expectations(
        self, sequences: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward on a batch of days; return per-minute posteriors, expected counts and log likelihood."""
        observed = (
            sequences.flatten().flatten().to_numpy().reshape(-1, self.mean.shape[1])
        )
        lengths = sequences.value_lengths().to_numpy()
        valid_mask = np.arange(lengths.max()) < lengths[:, None]
        squared_z_scores = (observed[:, None] - self.mean) ** 2 / self.variance
        log_density = -0.5 * (squared_z_scores + np.log(2 * np.pi * self.variance)).sum(
            axis=2
        )
        # Subtract each minute's maximum log density to avoid underflow on extreme outliers.
        max_log_density = log_density.max(axis=1, keepdims=True)
        # Padding has the same density in every state, so it does not affect the preceding minutes.
        density = np.ones((*valid_mask.shape, len(REGIMES)))
        density[valid_mask] = np.exp(log_density - max_log_density)

        forward = np.empty_like(density)
        backward = np.ones_like(density)
        scale = np.empty(valid_mask.shape)
        state_prior = self.start
        for minute in range(valid_mask.shape[1]):
            joint = state_prior * density[:, minute]
            scale[:, minute] = joint.sum(axis=1)
            forward[:, minute] = joint / scale[:, minute, None]
            state_prior = forward[:, minute] @ self.transition
        scaled_density = density / scale[:, :, None]
        for minute in range(valid_mask.shape[1] - 1, 0, -1):
            backward[:, minute - 1] = (
                scaled_density[:, minute] * backward[:, minute]
            ) @ self.transition.T

        posteriors = (forward * backward)[valid_mask]
        transition_counts = self.transition * (
            forward[:, :-1][valid_mask[:, 1:]].T
            @ (scaled_density * backward)[:, 1:][valid_mask[:, 1:]]
        )
        start_counts = (forward[:, 0] * backward[:, 0]).sum(axis=0)
        counts = np.column_stack(
            [
                start_counts,
                posteriors.sum(axis=0),
                transition_counts,
                posteriors.T @ observed,
                posteriors.T @ observed**2,
            ]
        )
        return (
            posteriors,
            counts.ravel(),
            float(np.log(scale[valid_mask]).sum() + max_log_density.sum()),
        )


def build_minute_observations(ticks: DataFrame) -> DataFrame:
    """Compute each quoted minute's return, mean spread and tick count. After a gap, the return is open-to-close."""
    minute_bars = ticks.groupBy(
        *DAY_KEY, period_start("timestamp_utc", MINUTE).alias("minute_start")
    ).agg(*ohlc_aggs(), (avg(spread()) * PIPS_PER_UNIT).alias("spread_pips"))
    day_window = Window.partitionBy(*DAY_KEY).orderBy("minute_start")
    is_consecutive = (
        seconds_between(lag("minute_start").over(day_window), "minute_start") == MINUTE
    )
    reference_price = when(is_consecutive, lag("close").over(day_window)).otherwise(
        col("open")
    )
    with_return = minute_bars.withColumn(
        "return_pips", (col("close") - reference_price) * PIPS_PER_UNIT
    )
    return with_return.select(*DAY_KEY, "minute_start", *MEASURE_COLUMNS)


def build_day_sequences(minutes: DataFrame) -> DataFrame:
    """Return one row per symbol-day with its sorted `minutes` and their `observed` values, standardised per symbol."""
    minutes = materialize(minutes)
    log_features = {
        name: log1p(F.expr(expr)) for name, expr in OBSERVATION_EXPRS.items()
    }
    symbol_stats = minutes.groupBy("symbol").agg(
        *(avg(feature).alias(f"mean_{name}") for name, feature in log_features.items()),
        *(
            greatest(stddev_pop(feature), lit(_MIN_SCALE)).alias(f"scale_{name}")
            for name, feature in log_features.items()
        ),
    )
    z_scores = [
        (feature - col(f"mean_{name}")) / col(f"scale_{name}")
        for name, feature in log_features.items()
    ]
    minute_struct = struct(
        "minute_start", *MEASURE_COLUMNS, array(*z_scores).alias("observed")
    )
    with_stats = lookup(
        minutes, materialize(symbol_stats), ["symbol"], spread_by="minute_start"
    )
    return with_stats.groupBy(*DAY_KEY).agg(
        sort_array(collect_list(minute_struct)).alias("minutes")
    )


def fit_regimes(
    sequences: DataFrame, max_iterations: int = 500, tolerance: float = 0.001
) -> RegimeModel:
    """Run Baum-Welch until the log likelihood per minute improves by less than `tolerance`.

    Raises `ConvergenceError` if that does not happen within `max_iterations`.
    """
    model = RegimeModel.initial()
    previous_mean_log_likelihood = -np.inf
    for _ in range(max_iterations):
        totals = _compute_sufficient_stats(sequences, model)
        if not len(totals):
            return model
        minute_count = totals[0]
        log_likelihood = totals[1]
        counts = totals[2:]
        model = RegimeModel.from_counts(counts)
        if log_likelihood / minute_count - previous_mean_log_likelihood < tolerance:
            return model.named_in_order()
        previous_mean_log_likelihood = log_likelihood / minute_count
    raise ConvergenceError(
        f"The regimes were still changing after {max_iterations} passes"
    )


def label_minutes(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each minute with its most likely `regime` given the full day, and that regime's posterior `probability`."""

    @arrow_udf("array<double>")
    def state_probabilities(batch: pa.Array) -> pa.Array:
        posteriors = np.concatenate(
            [model.expectations(chunk)[0] for chunk in _iter_chunks(batch)]
        )
        end_offsets = np.cumsum(batch.value_lengths().to_numpy()) * len(REGIMES)
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]), posteriors.ravel()
        )

    probabilities = F.slice("states", col("pos") * len(REGIMES) + 1, len(REGIMES))
    max_probability = array_max("chances")
    regime = element_at(
        lit(list(REGIMES)), array_position("chances", max_probability).cast("int")
    )
    return (
        sequences.select(
            "symbol", "minutes", state_probabilities("minutes.observed").alias("states")
        )
        .select("symbol", "states", posexplode("minutes"))
        .select("symbol", "col.*", probabilities.alias("chances"))
        .select(
            "symbol",
            "minute_start",
            regime.alias("regime"),
            max_probability.alias("probability"),
            *MEASURE_COLUMNS,
        )
    )


def train_regimes(ticks: DataFrame, releases: VersionedOutput) -> DataFrame:
    """Fit one model to all symbols, publish its parameters, and label every minute."""
    sequences = materialize(build_day_sequences(build_minute_observations(ticks)))
    model = fit_regimes(sequences)
    parameters = pa.table(
        {
            "regime": REGIMES,
            **{name: values.tolist() for name, values in vars(model).items()},
        }
    )
    with releases.publish() as release_dir:
        write_parquet(ticks.sparkSession.createDataFrame(parameters), release_dir)
    return label_minutes(sequences, model)


def _iter_chunks(sequences: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        sequences.slice(start, _DAYS_PER_CHUNK)
        for start in range(0, len(sequences), _DAYS_PER_CHUNK)
    )


def _compute_sufficient_stats(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    """Return the minute count, log likelihood and expected counts as one array, which is empty for empty input."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch["observed"]):
                posteriors, counts, log_likelihood = model.expectations(chunk)
                values = np.concatenate([[len(posteriors), log_likelihood], counts])
                yield pa.record_batch(
                    {"place": np.arange(len(values)), "value": values}
                )

    partial_stats = sequences.select("minutes.observed").mapInArrow(
        compute_partial_stats, "place bigint, value double"
    )
    return np.array(
        [
            total
            for _, total in sorted(
                partial_stats.groupBy("place").sum("value").collect()
            )
        ]
    )
