"""Merging of consecutive rows into runs (gaps and islands) that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lag, lead, lit, struct, when

from tickledger.operators.keyed import union_all

LagAccessor = Callable[[str], Column]


def merge_runs(
    segments: Sequence[DataFrame],
    block: Sequence[str],
    order: Sequence[str],
    continues: Callable[[LagAccessor], Column],
    merged: dict[str, Column],
    keep: Column | None = None,
) -> DataFrame:
    """Merge each symbol's consecutive `segments` into one row per maximal run, with the columns in `merged`.

    `continues(lag)` tests whether a segment extends the previous one, whose columns are available as `lag(name)`.
    `merged` holds the aggregates that combine several segments into one with the same columns, including the
    `order` columns. The `block` columns must be non-decreasing in that order, and limit how many rows a task
    sorts. Segments may be split across DataFrames, as long as each block is contained in one.

    Runs are first merged within each block. Only a block's first and last runs can be incomplete, so only those
    two are merged across blocks. `keep` filters the completed runs.
    """
    keep = lit(True) if keep is None else keep
    aggregates = [aggregate.alias(name) for name, aggregate in merged.items()]

    def aggregate_runs(
        df: DataFrame, partition_cols: Sequence[str], can_extend: Column
    ) -> DataFrame:
        window = Window.partitionBy("symbol", *partition_cols).orderBy(*order)
        extends_run = can_extend & continues(lambda name: lag(name).over(window))
        flags = {
            "_starts": when(extends_run, 0).otherwise(1),
            "_ends": isnull(lead("symbol").over(window)),
        }
        run_id = F.sum("_starts").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        numbered = df.withColumns(flags).withColumn("_run", run_id)
        return numbered.groupBy("symbol", *partition_cols, "_run").agg(
            *aggregates, bool_or("_ends").alias("_ends")
        )

    is_first_run = col("_run") == 1
    is_boundary_run = is_first_run | col("_ends")
    block_runs = union_all(
        aggregate_runs(df, block, lit(True)).filter(is_boundary_run | keep)
        for df in segments
    )
    keyed_runs = block_runs.withColumn(
        "_inside", when(~is_boundary_run, struct(*block))
    )
    return (
        aggregate_runs(keyed_runs, ["_inside"], is_first_run)
        .filter(keep)
        .select("symbol", *merged)
    )
