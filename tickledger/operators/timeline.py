"""Window functions over each symbol's full history, computed in independent time blocks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    last,
    lead,
    pmod,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tickledger.functions.clock import DAY, MICROS_PER_SECOND, period_index
from tickledger.workspace import get_shuffle_partitions


def with_time_window_columns(
    df: DataFrame,
    time_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int | None = None,
    after: int | None = None,
    block: int = DAY,
) -> DataFrame:
    """Add window columns as if all rows of a symbol were one partition ordered by `time_col`.

    `df` must have one row per symbol and timestamp, which bounds the size of a block of `block` seconds: a day
    holds at most 86,400 per-second bars. `before` and `after` are the lookback and lookahead in seconds. Each block
    is padded with the rows in that overlap plus the nearest row beyond it, at any distance, so 0 is enough for
    `lag` or `lead`. Use None if the windows do not extend in that direction.
    """
    spans = {
        side: span for side, span in ((-1, before), (1, after)) if span is not None
    }
    block = max(block, *spans.values())
    source_block = period_index(time_col, block)
    offset = pmod(unix_seconds(time_col), block)
    # Whether a row falls in the next block's lookback (side -1) or the previous block's lookahead (side 1).
    in_overlap = {
        side: offset < span if side > 0 else offset >= block - span
        for side, span in spans.items()
    }

    block_ids = [
        source_block,
        *(
            when(in_overlap[side], source_block - side)
            for side, span in spans.items()
            if span
        ),
    ]
    replicated = df.withColumn("_block", explode(array(*block_ids))).filter(
        "_block IS NOT NULL"
    )
    # The neighbor lookup reuses this shuffle, so the upstream stages run only once.
    replicated = _repartition_by_block(replicated)
    neighbors = _find_nearest_outside_overlap(
        replicated, time_col, col("_block") == source_block, in_overlap
    )
    padded = replicated.union(
        _repartition_by_block(neighbors.select(*replicated.columns))
    )

    window = Window.partitionBy("_block", "symbol").orderBy("_micros")
    windowed = padded.withColumn("_micros", unix_micros(time_col)).withColumns(
        build_columns(window)
    )
    return windowed.filter(col("_block") == source_block).drop("_block", "_micros")


def trailing_frame(window: WindowSpec, seconds: int) -> WindowSpec:
    """Return a range frame covering the current row and rows less than `seconds` before it."""
    return window.rangeBetween(1 - seconds * MICROS_PER_SECOND, Window.currentRow)


def trailing_mean(value_col: str, window: WindowSpec, seconds: int) -> Column:
    """Compute the mean over `trailing_frame`, for values of similar magnitude such as prices.

    Spark re-aggregates a sliding frame for every row. Subtracting two cumulative sums keeps the cost independent
    of the frame length.
    """
    current = _asof_frame(window, 0)
    lagged = _asof_frame(window, -seconds)
    total = F.sum(value_col)
    count = F.count(value_col)
    return (total.over(current) - zeroifnull(total.over(lagged))) / (
        count.over(current) - count.over(lagged)
    )


def value_asof(value: Column | str, window: WindowSpec, offset_seconds: int) -> Column:
    """Return the value as of `offset_seconds` after the current row (before if negative), with no staleness limit."""
    return last(value).over(_asof_frame(window, offset_seconds))


def _asof_frame(window: WindowSpec, offset_seconds: int) -> WindowSpec:
    return window.rangeBetween(
        Window.unboundedPreceding, offset_seconds * MICROS_PER_SECOND
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "_block", "symbol")


def _find_nearest_outside_overlap(
    df: DataFrame, time_col: str, is_original: Column, overlaps: dict[int, Column]
) -> DataFrame:
    """For each block and side, return the symbol's nearest row beyond the block's overlap."""
    value_cols = [
        name for name in df.columns if name not in (time_col, "symbol", "_block")
    ]
    row = when(is_original, struct(time_col, *value_cols))
    window = Window.partitionBy("symbol").orderBy("_block")
    boundary_aggs, neighbors = [], []
    for side, in_overlap in overlaps.items():
        agg_fn, name = (F.min, "first") if side > 0 else (F.max, "last")
        boundary_aggs += [
            agg_fn(row).alias(name),
            agg_fn(when(~in_overlap, row)).alias(f"{name}_kept"),
        ]
        is_adjacent = lead("_block", side).over(window) == col("_block") + side
        beyond_overlap = coalesce(
            lead(f"{name}_kept", side).over(window), lead(name, 2 * side).over(window)
        )
        neighbors.append(
            when(is_adjacent, beyond_overlap).otherwise(lead(name, side).over(window))
        )
    return (
        df.groupBy("_block", "symbol")
        .agg(*boundary_aggs, bool_or(is_original).alias("_has_rows"))
        .filter("_has_rows")
        .withColumn("_picks", array(*neighbors))
        .select("_block", "symbol", inline("_picks"))
        .filter(isnotnull(time_col))
    )
