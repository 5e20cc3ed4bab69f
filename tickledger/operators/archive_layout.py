"""Sort ticks into archive order with a single shuffle, so that consecutive tasks write consecutive files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from tickledger.functions.clock import integer_divide
from tickledger.functions.names import archive_name
from tickledger.functions.quotes import nan_to_null
from tickledger.operators.cleaning import aggregate_copies, flag_repeats_by_sorting
from tickledger.operators.day_layout import DayLayout
from tickledger.operators.keyed import lookup
from tickledger.operators.slices import SLICE_COLUMN, with_slice_number
from tickledger.schemas import DAY_KEY, TICK_ORDER
from tickledger.workspace import materialize

_UNDATED = "undated"
# Identifies a whole non-skewed day, or one task's slice of a hot (skewed) day.
_TASK_RANGE_KEY = ("symbol", "archive", "date", "_task")


@dataclass(frozen=True)
class DayRangePartitioning:
    """Range partitioning of daily `ticks` by day, balanced using the `rows` counts in `days`.

    `spans` holds each symbol's `first_date` and `last_date` for its archive label. Ticks that must preserve their own
    order across days are partitioned as a single day with a null `date`, which sorts first.
    """

    ticks: DataFrame
    days: DataFrame
    spans: DataFrame
    layout: DayLayout

    @classmethod
    def of(
        cls,
        ticks: DataFrame,
        label_days: DataFrame | None = None,
        counts: DataFrame | None = None,
    ) -> DayRangePartitioning:
        """Build by counting ticks per day, or summing `rows` in precomputed `counts`. Labels also cover `label_days`."""
        source, row_count = (
            (ticks, count("*")) if counts is None else (counts, F.sum("rows"))
        )
        days = materialize(source.groupBy(*DAY_KEY).agg(row_count.alias("rows")))
        covered_days = (
            days
            if label_days is None
            else days.union(label_days.select(*DAY_KEY, lit(0)))
        )
        return cls.of_counts(
            ticks,
            days,
            covered_days.selectExpr("*", "date AS first_date", "date AS last_date"),
        )

    @classmethod
    def of_counts(
        cls, ticks: DataFrame, days: DataFrame, date_ranges: DataFrame | None = None
    ) -> DayRangePartitioning:
        """Build from materialized `days`. `first_date` and `last_date` come from `date_ranges` if given, else `days`."""
        layout = DayLayout.of_counts(days)
        by_symbol = (days if date_ranges is None else date_ranges).groupBy("symbol")
        date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
            "last_date"
        )
        return cls(
            ticks,
            days,
            by_symbol.agg(*date_bounds, F.sum(_padded_day_size(layout)).alias("rows")),
            layout,
        )

    def by(self, *sort_cols: str) -> DataFrame:
        """Return all ticks sorted by date and then by `sort_cols`, which must be unique within a day."""
        return self._dealt(self.ticks, sort_cols).sortWithinPartitions(
            *_TASK_RANGE_KEY, *sort_cols
        )

    def distinct_by_time(self) -> DataFrame:
        """Deduplicate ticks, keeping the first occurrence, and sort by date, time and arrival. NaN is equal to null.

        `is_new_instant` flags the first tick of each timestamp on non-skewed days; it is null on hot days.
        """
        ticks = self.ticks
        sort_cols = ["_untimed", *TICK_ORDER]
        window = Window.partitionBy(*_TASK_RANGE_KEY).orderBy(*sort_cols)
        timestamp_changed = ~equal_null(
            "timestamp_utc", lag("timestamp_utc").over(window)
        )
        is_new_instant = timestamp_changed | isnull(lag("tick_id").over(window))
        if self.layout.hot_days:
            is_hot = self.layout.is_hot()
            deduped_hot = aggregate_copies(
                ticks.filter(is_hot), compared=nan_to_null
            ).drop("copies")
            ticks = ticks.filter(~is_hot).unionByName(deduped_hot)
            is_new_instant = when(~is_hot, is_new_instant)
        deduped = flag_repeats_by_sorting(
            self._dealt(ticks, sort_cols), _TASK_RANGE_KEY
        ).filter("NOT is_repeat")
        return deduped.withColumn(
            "is_new_instant", is_new_instant
        ).sortWithinPartitions(*_TASK_RANGE_KEY, *sort_cols)

    def _dealt(self, ticks: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Repartition by task id: the day's padded row offset // rows per task, plus any preceding hot-day slices."""
        layout = self.layout
        null_ts_flag = {"_untimed": isnull("timestamp_utc")}
        rows_per_task = _rows_per_task(layout)
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        # These windows are small: one row per symbol, and one row per day of a symbol.
        symbol_offset = zeroifnull(
            F.sum("rows").over(preceding.orderBy("symbol"))
        ).alias("before")
        day_offset = zeroifnull(
            F.sum(_padded_day_size(layout)).over(
                preceding.partitionBy("symbol").orderBy("date")
            )
        )
        days = self.days.join(
            self.spans.select("symbol", _archive_label(), symbol_offset), "symbol"
        )
        offset = col("before") + day_offset + _leading_padding(layout)
        tasks = materialize(
            days.select(
                _null_safe_day_key(),
                "archive",
                integer_divide(offset, rows_per_task).alias("_task"),
            )
        )

        keyed = ticks.select("*", _null_safe_day_key()).withColumns(null_ts_flag)
        assigned = lookup(keyed, tasks, ["_day"], spread_by="tick_id")
        if layout.hot_days:
            hot_ticks = self.ticks.filter(layout.is_hot()).withColumns(null_ts_flag)
            hot_rows = layout.hot_rows
            assigned = with_slice_number(
                assigned,
                [*DAY_KEY, *sort_cols],
                hot_ticks,
                size=hot_rows,
                slices=hot_rows // rows_per_task + 1,
            )
            assigned = assigned.withColumn("_task", col("_task") + col(SLICE_COLUMN))
        assigned = assigned.withColumn("_task", col("_task").cast("int")).drop(
            "_day", SLICE_COLUMN
        )
        max_slices = (
            2 * (layout.hot_rows // rows_per_task + 1) if layout.hot_days else 0
        )
        last_task = tasks.agg(zeroifnull(F.max("_task"))).first()[0]
        return assigned.repartitionById(last_task + 1 + max_slices, col("_task"))


def _archive_label() -> Column:
    return coalesce(archive_name(), lit(_UNDATED)).alias("archive")


def _null_safe_day_key() -> Column:
    """Return a struct join key for the day that also matches when the date is null."""
    return struct(*DAY_KEY).alias("_day")


def _rows_per_task(layout: DayLayout) -> int:
    return layout.rows // layout.tasks + 1


def _leading_padding(layout: DayLayout) -> Column:
    """Return the padding before a day, in rows, so that a task exceeds its target size by at most 25%.

    A hot day is padded by a full task on both sides, so that its slices share no task with another day.
    """
    excess = greatest(col("rows") - _rows_per_task(layout) // 4, lit(0))
    return (
        when(layout.is_hot(), _rows_per_task(layout)).otherwise(excess)
        if layout.hot_days
        else excess
    )


def _padded_day_size(layout: DayLayout) -> Column:
    rows = col("rows")
    return _leading_padding(layout) + (
        when(layout.is_hot(), _rows_per_task(layout)).otherwise(rows)
        if layout.hot_days
        else rows
    )
