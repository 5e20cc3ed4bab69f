"""GARCH(1,1) with variance targeting, fitted to each symbol's minute returns.

Normalised by the base variance, the conditional variance is `1 + alpha * s`, where `s` is a sum of past shocks
(squared return minus 1) with decay factor beta. The recurrence is linear, so the state carried between weeks is
a single number per beta, and all weeks of a symbol can evaluate the full parameter grid in parallel.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct

from tickledger.operators.keyed import lookup
from tickledger.operators.recurrence import Block, decayed_sums, run_recurrence
from tickledger.operators.volatility import with_week
from tickledger.workspace import materialize

BASIS_POINTS = 10_000

# Grid points are integers in units of 1/10,000, so they match exactly as grouping keys across weeks.
_PARAM_SCALE = 10_000
# Just under 0.999, so that alpha + beta stays within that bound after conversion to doubles.
_MAX_PERSISTENCE = 9_989
_GRID_RADIUS = 10


@dataclass(frozen=True)
class _GridLoss:
    """Sum the loss of each feasible pair within `_GRID_RADIUS` steps of the symbol's `alpha` and `beta`."""

    step: int
    state_type = "double"
    output = "alpha bigint, beta bigint, loss double"

    def _axis(self, centre: int) -> np.ndarray:
        return np.unique(
            np.clip(
                centre + self.step * np.arange(-_GRID_RADIUS, _GRID_RADIUS + 1),
                0,
                _MAX_PERSISTENCE,
            )
        )

    def summarize(self, block: Block) -> np.ndarray:
        betas = self._axis(block["beta"][0]) / _PARAM_SCALE
        block_sums = decayed_sums(block["square"] - 1, betas)[:, -1]
        return np.concatenate([betas ** len(block["square"]), block_sums])

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        decay, block_sums = summary.reshape(2, -1)
        return decay * state + block_sums if len(state) else block_sums

    def replay(self, state: np.ndarray, block: Block) -> Block:
        squared_returns = block["square"]
        alphas = self._axis(block["alpha"][0])
        betas = self._axis(block["beta"][0])
        pairs, losses = [], []
        for beta, initial_state in zip(
            betas, state if len(state) else np.zeros(len(betas))
        ):
            shock_sums = decayed_sums(
                np.concatenate([[initial_state], squared_returns[:-1] - 1]),
                np.array([beta / _PARAM_SCALE]),
            )
            feasible_alphas = np.unique(np.minimum(alphas, _MAX_PERSISTENCE - beta))
            variances = 1 + feasible_alphas[:, None] / _PARAM_SCALE * shock_sums
            losses.append((np.log(variances) + squared_returns / variances).sum(axis=1))
            pairs += [(alpha, beta) for alpha in feasible_alphas]
        alpha, beta = np.array(pairs).T
        return {"alpha": alpha, "beta": beta, "loss": np.concatenate(losses)}


def fit_garch(
    returns: DataFrame, min_returns: int = 100, steps: tuple[int, ...] = (500, 50)
) -> DataFrame:
    """Return each symbol's fitted `alpha`, `beta` and mean `loss`, using `compute_minute_returns` in basis points.

    Runs one grid search per step size in `steps`, in units of 1/10,000. The first grid spans the feasible region,
    and each later one refines around the symbol's best pair so far, so the loss never increases.
    """
    squared_return = F.pow(col("r") * BASIS_POINTS, 2).alias("square")
    squared_returns = materialize(
        returns.select("symbol", "minute_start", squared_return)
    )
    symbol_stats = squared_returns.groupBy("symbol").agg(
        count("*").alias("return_count"), avg("square").alias("base_variance")
    )
    symbol_stats = materialize(
        symbol_stats.filter(
            (col("return_count") >= min_returns) & (col("base_variance") > 0)
        )
    )

    best_params = symbol_stats.withColumns(
        {"alpha": lit(_PARAM_SCALE // 2), "beta": lit(_PARAM_SCALE // 2)}
    )
    for step in steps:
        normalised = lookup(
            squared_returns, best_params, ["symbol"], spread_by="minute_start"
        ).selectExpr(
            "symbol",
            "minute_start",
            "square / base_variance AS square",
            "alpha",
            "beta",
        )
        weekly_losses = run_recurrence(
            with_week(normalised), ["week"], ["minute_start"], _GridLoss(step)
        )
        total_losses = weekly_losses.groupBy("symbol", "alpha", "beta").agg(
            F.sum("loss").alias("loss")
        )
        min_losses = total_losses.groupBy("symbol").agg(
            F.min(struct("loss", "alpha", "beta")).alias("winner")
        )
        best_params = materialize(
            symbol_stats.join(min_losses.select("symbol", "winner.*"), "symbol")
        )
    return best_params.select(
        *symbol_stats.columns,
        *((col(name) / _PARAM_SCALE).alias(name) for name in ("alpha", "beta")),
        expr("loss / return_count AS loss"),
    )
