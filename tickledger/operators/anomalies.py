"""Detect stale quotes and isolated price spikes by comparing neighbouring ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lag,
    least,
    min_by,
    size,
    struct,
    when,
)

from tickledger.functions.clock import MICROS_PER_SECOND, micros_between
from tickledger.functions.quotes import mid
from tickledger.functions.statistics import array_median
from tickledger.operators.keyed import union_all
from tickledger.operators.runs import merge_runs
from tickledger.operators.slices import SLICE_COLUMN, SlicedFrame
from tickledger.schemas import DAY_KEY, TICK_ORDER


def find_stale_quote_runs(
    sliced: SlicedFrame, min_ticks: int = 5, min_seconds: int = 60
) -> DataFrame:
    """Find runs of consecutive ticks with unchanged bid and ask that span at least `min_ticks` and `min_seconds`."""
    run_exprs = (
        *sliced.columns,
        "symbol",
        "tick_id AS first_tick_id",
        "timestamp_utc AS run_start",
        "timestamp_utc AS run_end",
        "1L AS ticks",
        "bid",
        "ask",
    )
    meets_min_duration = (
        micros_between("run_start", "run_end") >= min_seconds * MICROS_PER_SECOND
    )
    return merge_runs(
        [ticks.selectExpr(*run_exprs) for ticks in sliced.tables],
        block=sliced.columns,
        order=["run_start", "first_tick_id"],
        continues=lambda previous: (previous("bid") == col("bid"))
        & (previous("ask") == col("ask")),
        merged={
            "first_tick_id": min_by(
                "first_tick_id", struct("run_start", "first_tick_id")
            ),
            "run_start": F.min("run_start"),
            "run_end": F.max("run_end"),
            "ticks": F.sum("ticks"),
            "bid": F.min("bid"),
            "ask": F.min("ask"),
        },
        keep=(col("ticks") >= min_ticks) & meets_min_duration,
    )


def detect_spikes(
    sliced: SlicedFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    threshold: float = 0.005,
) -> DataFrame:
    """Return ticks whose mid is more than `threshold` from the median of the `radius` same-day ticks on each side."""
    # The median lies between the min and max, so this prefilter avoids the array sort for most ticks.
    is_candidate = (
        expr("greatest(mid - array_min(around), array_max(around) - mid)") > threshold
    )
    return (
        _with_neighbours(sliced, radius, is_candidate)
        .withColumn("around", array_compact("around"))
        .filter(size("around") >= min_neighbours)
        .select(
            "tick_id",
            "symbol",
            "timestamp_utc",
            "mid",
            array_median("around").alias("local_median"),
        )
        .withColumn("deviation", expr("mid - local_median"))
        .filter(F.abs("deviation") > threshold)
    )


def _with_neighbours(sliced: SlicedFrame, radius: int, predicate: Column) -> DataFrame:
    """Return ticks matching `predicate`, with their `mid` and an `around` array of neighbouring mid prices.

    In sliced days, most ticks have all their neighbours in the same slice. Ticks near a slice boundary get theirs
    from a second, small window containing only the rows at either end of each slice.
    """

    def neighbour_mids(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*DAY_KEY, *partition_cols).orderBy(*TICK_ORDER)
        return array(
            *(
                lag("mid", offset).over(window)
                for offset in range(-radius, radius + 1)
                if offset
            )
        )

    def transform_unsliced_days(ticks: DataFrame) -> DataFrame:
        return ticks.withColumn("around", neighbour_mids())

    def transform_sliced_days(ticks: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*DAY_KEY, SLICE_COLUMN).orderBy(*TICK_ORDER)
        row_number = F.row_number().over(slice_window)
        slice_size = count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        boundary_distance = col("depth")
        is_interior = boundary_distance > 2 * radius
        cross_slice_mids = neighbour_mids(when(is_interior, col(SLICE_COLUMN)))
        return (
            ticks.withColumns(
                {
                    "around": neighbour_mids(SLICE_COLUMN),
                    "depth": least(row_number, slice_size - row_number + 1),
                }
            )
            .filter(~is_interior | predicate)
            .withColumn(
                "around",
                when(boundary_distance > radius, col("around")).otherwise(
                    cross_slice_mids
                ),
            )
            .drop("depth")
        )

    branches = (
        (sliced.whole, transform_unsliced_days),
        (sliced.cut, transform_sliced_days),
    )
    return union_all(
        transform(ticks.withColumn("mid", mid()))
        for ticks, transform in branches
        if ticks is not None
    ).filter(predicate)
