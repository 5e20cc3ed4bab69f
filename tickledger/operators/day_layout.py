"""Partition ticks by day in a single shuffle, with skew handling for very large days.

Nearly all tick processing is scoped to one symbol and day. Once a day is sorted in one partition, deduplication,
counters, bars and windows need no further shuffle. This is only safe for days that fit in one task, so rows are
first counted per day, which reads just two low-cardinality columns. Hot days are separated and distributed over
all tasks: by the full quote for aggregations, and in sampled slices for order-dependent operations.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    isnull,
    lit,
    zeroifnull,
)

from tickledger.operators.slices import SLICE_COLUMN, SlicedFrame, with_slice_number
from tickledger.schemas import DAY_KEY
from tickledger.workspace import cached, get_shuffle_partitions

Step = Callable[[DataFrame], DataFrame]

# Days with at most this many ticks are never worth splitting, regardless of their share of the table.
SMALL_DAY_SETTING = "spark.tickledger.smallDayRows"
_SMALL_DAY_ROWS = "10000"
# The session's shuffle partition count is overridden when ticks per task would fall outside these bounds. Each task
# sorts its ticks in memory, at 200 to 500 bytes per tick.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class SplitDays:
    """Ticks split into `ordinary` days, each within a single partition, and optional `hot` (skewed) days.

    `unprocessed` is the hot data before transformations. It is cheap to sample and has about `hot_rows` rows.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    unprocessed: DataFrame | None = None
    hot_rows: int = 0

    def then(self, step: Step, spread: Step | None = None) -> SplitDays:
        """Apply a per-day transformation. If `step` uses whole-day windows, pass a skew-safe version as `spread`."""
        hot = None if self.hot is None else (spread or step)(self.hot)
        return replace(self, ordinary=step(self.ordinary), hot=hot)

    def with_column(self, name: str, value: Column) -> SplitDays:
        """Add a column to every part, including `unprocessed`, so it can be used as a sort key."""
        parts = (self.ordinary, self.hot, self.unprocessed)
        return SplitDays(
            *(part.withColumn(name, value) for part in parts if part is not None),
            hot_rows=self.hot_rows,
        )

    def together(self) -> DataFrame:
        """Union the ordinary and hot parts into one DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    @contextmanager
    def cached(self) -> Iterator[SplitDays]:
        """Cache both parts for the duration of a `with` block, preserving their partitioning."""
        with cached(self.ordinary), (
            nullcontext() if self.hot is None else cached(self.hot)
        ):
            yield self

    def sorted_parts(self, order_by: Sequence[Column | str]) -> list[DataFrame]:
        """Return the parts with each day sorted by `order_by`. Hot days span consecutive range partitions."""
        sort_keys = [*DAY_KEY, *order_by]
        parts = [self.ordinary]
        if self.hot is not None:
            num_partitions = max(
                get_shuffle_partitions(self.hot.sparkSession),
                min_task_count(self.hot_rows),
            )
            parts.append(self.hot.repartitionByRange(num_partitions, *sort_keys))
        return [part.sortWithinPartitions(*sort_keys) for part in parts]

    def in_order(self, keys: Sequence[str], order_by: Sequence[str]) -> SlicedFrame:
        """Slice for ordered processing, one slice per ordinary day. Dates must be non-decreasing under `order_by`."""
        ordinary_slices = self.ordinary.withColumn(SLICE_COLUMN, lit(0))
        hot_slices = None
        if self.hot is not None:
            hot_slices = with_slice_number(
                self.hot, [*DAY_KEY, *order_by], self.unprocessed, size=self.hot_rows
            )
        return SlicedFrame(
            tuple(keys),
            tuple(order_by),
            ("date", SLICE_COLUMN),
            ordinary_slices,
            hot_slices,
        )


@dataclass(frozen=True)
class DayLayout:
    """A partitioning plan: the number of `tasks` and the row counts of `hot_days`, which exceed one task's share.

    By definition there are fewer hot days than tasks, so they can be inlined in a filter used for scan pruning.
    """

    tasks: int
    hot_days: Mapping[tuple[str, dt.date | None], int] = field(default_factory=dict)
    rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, ticks_per_row: Column | None = None) -> DayLayout:
        """Build a layout by counting ticks per day. Each row is one tick unless `ticks_per_row` is given."""
        tick_count = (
            count("*") if ticks_per_row is None else zeroifnull(F.sum(ticks_per_row))
        )
        return cls.of_counts(df.groupBy(*DAY_KEY).agg(tick_count.alias("rows")))

    @classmethod
    def of_counts(cls, counts: DataFrame) -> DayLayout:
        """Build a layout from per-day `rows` counts. A single pass finds both the total and the largest days."""
        spark = counts.sparkSession
        observation = Observation()
        counts = counts.select(*DAY_KEY, "rows")
        num_partitions = get_shuffle_partitions(spark)
        largest = (
            counts.observe(observation, F.sum("rows").alias("total"))
            .orderBy(desc("rows"))
            .take(num_partitions)
        )
        total_rows = observation.get["total"] if largest else 0
        num_tasks = _task_count(spark, total_rows)
        threshold = max(
            total_rows // num_tasks,
            int(spark.conf.get(SMALL_DAY_SETTING, _SMALL_DAY_ROWS)),
        )
        if len(largest) == num_partitions and largest[-1].rows > threshold:
            largest = counts.filter(col("rows") > threshold).collect()
        return cls(
            num_tasks,
            {
                (symbol, date): size
                for symbol, date, size in largest
                if size > threshold
            },
            total_rows,
        )

    @property
    def hot_rows(self) -> int:
        """Total number of ticks across all hot days."""
        return sum(self.hot_days.values())

    def is_hot(self) -> Column:
        """Return a predicate that matches rows of hot days and is never null."""
        symbols, dates = map(set, zip(*self.hot_days))
        in_dates = col("date").isin(list(dates - {None}))
        scan_filter = col("symbol").isin(list(symbols)) & (
            in_dates | isnull("date") if None in dates else in_dates
        )
        day_key = concat(
            coalesce(col("date").cast("string"), lit("")), lit("/"), "symbol"
        )
        return scan_filter & day_key.isin(
            [f"{date or ''}/{symbol}" for symbol, date in self.hot_days]
        )

    def split(self, df: DataFrame, unpack: Step = lambda ticks: ticks) -> SplitDays:
        """Repartition ordinary days by day and separate out the hot days. `unpack` converts input rows to ticks."""
        if not self.hot_days:
            return SplitDays(self._gathered(unpack(df)))
        hot = unpack(df.filter(self.is_hot()))
        ordinary = unpack(df.filter(~self.is_hot()))
        return SplitDays(self._gathered(ordinary), hot, hot, self.hot_rows)

    def _gathered(self, ticks: DataFrame) -> DataFrame:
        return ticks.repartition(self.tasks, *DAY_KEY)


def min_task_count(num_ticks: int) -> int:
    """Return the minimum number of tasks for `num_ticks` evenly distributed ticks to fit in task memory."""
    return math.ceil(num_ticks / _MAX_TASK_ROWS)


def _task_count(spark: SparkSession, num_ticks: int) -> int:
    """Choose the number of tasks for processing `num_ticks` ticks."""
    max_useful_tasks = max(
        spark.sparkContext.defaultParallelism, num_ticks // _MIN_TASK_ROWS
    )
    return max(
        min(get_shuffle_partitions(spark), max_useful_tasks), min_task_count(num_ticks)
    )


def split_days(
    ticks: DataFrame, where: Column | None = None, counts: DataFrame | None = None
) -> SplitDays:
    """Split the ticks matching `where` into ordinary and hot days.

    Days are counted before filtering to avoid reading extra columns. To skip that scan, pass precomputed `counts`
    whose `rows` sum to each day's tick count.
    """
    layout = (
        DayLayout.of(ticks) if counts is None else DayLayout.of(counts, col("rows"))
    )
    return layout.split(ticks if where is None else ticks.filter(where))
