"""Statistical column expressions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    get,
    log,
    log1p,
    shiftright,
    signum,
    size,
    sort_array,
    when,
)


def array_median(values: Column | str) -> Column:
    """Return the median of a null-free array, or null if empty. Averages the two middle values for even lengths."""
    sorted_values = sort_array(values)
    length = size(values)
    return (
        get(sorted_values, shiftright(length - 1, 1))
        + get(sorted_values, shiftright(length, 1))
    ) / 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving `log1p` transform to compress heavy tails. Maps 0 to 0."""
    return signum(value) * log1p(F.abs(value))


def log_loss(outcome: str, probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss of `probability` against the boolean `outcome` column."""
    return -avg(log(when(col(outcome), probability).otherwise(1 - probability)))
