"""Daily realised volatility at several sampling intervals, and per-minute EWMA volatility."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lag, last, lead, log, when

from tickledger.errors import ConfigurationError
from tickledger.functions.clock import WEEK, period_index
from tickledger.operators.recurrence import Block, decayed_sums, run_recurrence
from tickledger.operators.timeline import with_time_window_columns
from tickledger.schemas import DAY_KEY


def compute_daily_volatility(
    bars: DataFrame, steps: Sequence[int] = (1, 60, 300)
) -> DataFrame:
    """Compute daily realised volatility: the square root of the sum of squared log returns, not annualised.

    `steps` lists the sampling intervals in seconds. All intervals share one sort of the day's per-second bars.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("ts_second")
    preceding_rows = day_window.rowsBetween(Window.unboundedPreceding, -1)
    closes, returns, aggs = {}, {}, []
    for step in steps:
        next_in_same_period = period_index(
            lead("ts_second").over(day_window), step
        ) == period_index("ts_second", step)
        close_col = f"close_{step}"
        return_col = f"return_{step}"
        closes[close_col] = when(next_in_same_period, None).otherwise(col("close"))
        returns[return_col] = log(
            col(close_col) / last(close_col, ignorenulls=True).over(preceding_rows)
        )
        aggs.append(
            expr(
                f"struct({step} AS step_seconds, count({return_col}) AS return_count, "
                f"sqrt(sum({return_col} * {return_col})) AS volatility)"
            )
        )
    per_day = (
        bars.withColumns(closes)
        .withColumns(returns)
        .groupBy(*DAY_KEY)
        .agg(array(*aggs).alias("steps"))
    )
    return per_day.select(*DAY_KEY, inline("steps"))


def compute_minute_returns(closes: DataFrame) -> DataFrame:
    """Add `r`, the log return since the symbol's previous minute close. The first close has none and is dropped."""
    returns = with_time_window_columns(
        closes,
        "minute_start",
        lambda window: {"r": log(col("close") / lag("close").over(window))},
        before=0,
        block=WEEK,
    )
    return returns.filter("r IS NOT NULL")


def with_week(returns: DataFrame) -> DataFrame:
    """Add a `week` index that partitions the returns into blocks of at most 10,080 minutes."""
    return returns.withColumn("week", period_index("minute_start", WEEK))


@dataclass(frozen=True)
class _EwmaVariance:
    """Block-wise recurrence for the EWMA variance.

    A block maps its initial variance v to `decay ** length * v + block_contribution`, so its summary needs only
    three values: the first squared return, the cumulative decay and the block's contribution.
    """

    decay: float
    state_type = "double"
    output = "minute_start timestamp, close double, volatility double"

    def _own(self, block: Block) -> np.ndarray:
        return decayed_sums((1 - self.decay) * block["r"] ** 2, np.array([self.decay]))[
            0
        ]

    def summarize(self, block: Block) -> np.ndarray:
        return np.array(
            [block["r"][0] ** 2, self.decay ** len(block["r"]), self._own(block)[-1]]
        )

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        first_squared_return, cumulative_decay, block_contribution = summary
        return np.array(
            [
                cumulative_decay * (state[0] if len(state) else first_squared_return)
                + block_contribution
            ]
        )

    def replay(self, state: np.ndarray, block: Block) -> Block:
        # With no prior state, seed with the first squared return so that the first variance equals it.
        initial_variance = state[0] if len(state) else block["r"][0] ** 2
        variance = initial_variance * self.decay ** np.arange(
            1, len(block["r"]) + 1
        ) + self._own(block)
        return {
            "minute_start": block["minute_start"],
            "close": block["close"],
            "volatility": np.sqrt(variance),
        }


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA volatility for each row from `compute_minute_returns`, over the symbol's full history."""
    if not 0 <= decay <= 1:
        raise ConfigurationError(f"The decay must lie between 0 and 1, but is {decay}")
    return run_recurrence(
        with_week(returns), ["week"], ["minute_start"], _EwmaVariance(decay)
    )
