"""Ordered computation over groups of any size.

A window partitioned by symbol or by day sends the whole group to one task. This module instead range-partitions
the rows into slices of roughly equal size, regardless of group boundaries. Windows run within each slice, and
aggregates from preceding slices are propagated through one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tickledger.operators.keyed import union_all
from tickledger.workspace import get_shuffle_partitions

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 8
_MAX_SLICES = 1 << 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows of a group.

    `aggregate` must be associative and ignore nulls, since it is also applied to the per-slice partial results.
    `merge` is its two-argument form: it combines the result for the preceding slices with that for the current one.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> RunningAggregate:
        """Create a running sum over the preceding rows; 0 if there are none."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def highest(cls, value: Column) -> RunningAggregate:
        """Create a running maximum over the preceding rows; null if there are none."""
        return cls(value, F.max, greatest)


@dataclass(frozen=True)
class SlicedFrame:
    """Rows grouped by `keys`, ordered by `order` and sliced by `columns`, which are non-decreasing in that order.

    The rows are held in up to two DataFrames: `whole` has one slice per day, and `cut` has sampled slice boundaries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...]
    whole: DataFrame | None
    cut: DataFrame | None

    @property
    def tables(self) -> list[DataFrame]:
        """The DataFrames that are present. Processing them separately preserves the partitioning of each."""
        return [df for df in (self.whole, self.cut) if df is not None]

    @property
    def _slice_key(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.columns]))

    def with_running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over all preceding rows in the group, across slices."""
        window = _preceding_rows_frame(
            Window.partitionBy(*self._slice_key).orderBy(*self.order)
        )
        slice_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }

        def add_aggregates(
            df: DataFrame, get_prefix: Callable[[str], Column]
        ) -> DataFrame:
            columns = {
                name: agg.merge(get_prefix(name), slice_aggs[name])
                for name, agg in aggregates.items()
            }
            return df.withColumns(columns).drop(SLICE_COLUMN, "_carried")

        results, pending = [], self.tables
        if self.whole is not None and "date" in self.keys:
            # Each of these groups is a single slice, so there are no preceding slices to merge in.
            results.append(add_aggregates(pending.pop(0), lambda name: lit(None)))
        if pending:
            # The join would add this filter to one side only, preventing shuffle reuse between the two sides.
            key_not_null = " AND ".join(
                f"{name} IS NOT NULL"
                for name in self._slice_key
                if name != SLICE_COLUMN
            )
            pending = [df.filter(key_not_null) for df in pending]
            prefixes = self._carries(pending, aggregates)
            joined = (df.join(prefixes, self._slice_key, "left") for df in pending)
            results += [
                add_aggregates(df, lambda name: col(f"_carried.{name}"))
                for df in joined
            ]
        return union_all(results)

    def _carries(
        self, dfs: list[DataFrame], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's prefix aggregates over the preceding slices of its group."""
        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        summaries = union_all(
            df.groupBy(*self._slice_key).agg(*slice_aggs) for df in dfs
        )
        window = _preceding_rows_frame(
            Window.partitionBy(*self.keys).orderBy(*self.columns)
        )
        prefix_aggs = [
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries.select(
            *self._slice_key, struct(*prefix_aggs).alias("_carried")
        )

    def with_position(self, name: str = "position") -> DataFrame:
        """Add a consecutive, 1-based row number within each group."""
        return self.with_running(**{name: RunningAggregate.total(lit(1))}).withColumn(
            name, col(name) + 1
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add `previous`, a struct of the previous row's order columns and `columns`; null in a group's first row."""
        return self.with_running(
            previous=RunningAggregate.highest(struct(*self.order, *columns))
        )


def slice_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    like: DataFrame | None = None,
) -> SlicedFrame:
    """Range-partition rows into slices. The group `keys` must be non-null, and `order` unique within each group."""
    return SlicedFrame(
        tuple(keys),
        tuple(order),
        (SLICE_COLUMN,),
        None,
        with_slice_number(df, [*keys, *order], like),
    )


def with_slice_number(
    df: DataFrame,
    order: Sequence[str],
    like: DataFrame | None = None,
    *,
    size: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add `SLICE_COLUMN`, which splits the rows by `order` into at least `slices` ranges at sampled boundaries.

    The boundaries are embedded in the plan as literals, so slice assignment is deterministic under recomputation.
    They affect only load balancing, never results, so `like` may be a similar DataFrame that is cheaper to
    sample, such as the ticks before deduplication. Pass a known row count as `size` to skip counting it.
    """
    sort_key = struct(*order)
    candidates = (df if like is None else like).select(sort_key.alias("cut"))
    target_slices = slices or get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
    # With explicit `slices`, a task may get just one slice and skew won't average out, so use a full task's samples.
    samples = _SAMPLES_PER_SLICE * (_SLICES_PER_TASK if slices else 1)
    bounds = _sample_boundaries(
        candidates, candidates.count() if size is None else size, target_slices, samples
    )
    schema = ArrayType(df.select(*order).schema)

    # Unrolled binary search: each step determines one more bit of the slice number.
    df = df.withColumn(SLICE_COLUMN, lit(0))
    slice_id = col(SLICE_COLUMN)
    stride = len(bounds)
    while stride > 1:
        candidates = from_json(
            lit(f"[{','.join(bounds[stride // 2 :: stride])}]"),
            schema,
            _LOSSLESS_JSON_OPTIONS,
        )
        df = df.withColumn(
            SLICE_COLUMN,
            slice_id * 2 + when(sort_key >= candidates[slice_id], 1).otherwise(0),
        )
        stride //= 2
    return df


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_boundaries(
    candidates: DataFrame, row_count: int, target_slices: int, samples_per_slice: int
) -> list[str]:
    """Return evenly spaced sample quantiles of the `cut` column as JSON, ascending. Length is 0 or a power of two."""
    num_slices = min(1 << (target_slices - 1).bit_length(), _MAX_SLICES)
    sample_size = min(num_slices * samples_per_slice, _MAX_SLICES * _SAMPLES_PER_SLICE)
    fraction = min(1.0, sample_size / max(row_count, 1))
    sorted_keys = sort_array(collect_list("cut"))
    json_keys = transform(sorted_keys, lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS))
    sample = candidates.sample(fraction=fraction, seed=0).agg(json_keys).first()[0]
    return (
        [sample[len(sample) * index // num_slices] for index in range(num_slices)]
        if sample
        else []
    )
