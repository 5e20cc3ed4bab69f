"""Tables that are partitioned and overwritten by day."""

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    explode,
    lit,
    shiftleft,
)

from tickledger.operators.day_layout import SplitDays, split_days
from tickledger.operators.keyed import lookup, filter_by_symbols
from tickledger.schemas import DAILY_TICKS_SCHEMA, DAY_KEY, column_names
from tickledger.sources.day_files import add_new_days
from tickledger.sources.folders import Folder
from tickledger.sources.tables import (
    counting_from_footers,
    part_file_number,
    create_empty_df,
    read_parquet,
    write_parquet,
)
from tickledger.workspace import materialize


def tick_sort_order() -> list[Column]:
    """Return the sort keys for ticks: timestamp (nulls last), then arrival order."""
    return [asc_nulls_last("timestamp_utc"), asc("tick_id")]


def collect_distinct_dates(df: DataFrame) -> set[dt.date]:
    """Collect the distinct dates in `df` to the driver. The result has at most 366 values per year."""
    return set(df.agg(collect_set("date")).first()[0])


def materialize_with_dates(df: DataFrame) -> tuple[DataFrame, set[dt.date]]:
    """Materialize `df` and collect its distinct dates in a single pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, collect_set("date").alias("dates"))
    )
    return materialized, set(observation.get["dates"])


@dataclass(frozen=True)
class DailyTickStore:
    """A tick table partitioned as `symbol=.../date=...`."""

    root: Folder

    def read(self) -> DataFrame:
        """Read all stored ticks. Filters on symbol and date use partition pruning."""
        return (
            read_parquet(self.root, DAILY_TICKS_SCHEMA)
            if self.root.exists()
            else create_empty_df(self.root.spark, DAILY_TICKS_SCHEMA)
        )

    def read_in_stored_order(self) -> DataFrame:
        """Read all ticks, reassigning `tick_id` to increase in file and row order within each day."""
        if not self.root.exists():
            return self.read()
        row_position = shiftleft(
            part_file_number(col("_metadata.file_name")), 30
        ) + col("_metadata.row_index")
        return self.read().withColumn("tick_id", row_position)

    def count_days(self, symbols: DataFrame) -> DataFrame:
        """Return the row count (`rows`) of each non-empty day for the given symbols, reading only Parquet footers."""
        with counting_from_footers(self.root.spark):
            daily_counts = self.read().groupBy(*DAY_KEY).agg(count("*").alias("rows"))
            return materialize(
                filter_by_symbols(daily_counts.filter("rows > 0"), symbols, "date")
            )

    def replace_days(
        self, ticks: DataFrame, order_by: Sequence[Column | str] | None = None
    ) -> None:
        """Overwrite the (symbol, date) partitions present in `ticks`, leaving all others unchanged.

        Ticks are sorted by `order_by`, which defaults to time order. A regular day is written as one file, and a
        hot (skewed) day as multiple files whose names follow the sort order.
        """
        self.replace_split_days(split_days(ticks), order_by)

    def replace_split_days(
        self, days: SplitDays, order_by: Sequence[Column | str] | None = None
    ) -> None:
        """Like `replace_days`, but for ticks that are already split, so regular days need no further shuffle."""
        if not order_by:
            # Spark cannot prune the input columns of an Arrow task, so drop unused ones to avoid computing them.
            days = days.then(
                lambda ticks: ticks.select(*column_names(DAILY_TICKS_SCHEMA))
            )
            order_by = tick_sort_order()
        regular_days, *hot_parts = days.sorted_parts(order_by)
        if local_path := self.root.on_disk():
            regular_days = add_new_days(regular_days, local_path).sortWithinPartitions(
                *DAY_KEY, *order_by
            )
        for part in (regular_days, *hot_parts):
            write_parquet(
                part.select(*column_names(DAILY_TICKS_SCHEMA)),
                self.root,
                *DAY_KEY,
                mode="overwrite",
            )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A derived table, such as bars or events, in which each `date=...` partition holds all symbols.

    Dynamic partition overwrite only replaces partitions that receive rows. A date that becomes empty is therefore
    overwritten with a single tombstone row with a null symbol, which `read` filters out.
    """

    root: Folder
    schema: str
    order: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return column_names(self.schema)

    def dates(self, candidates: Collection[dt.date] | None = None) -> set[dt.date]:
        """Return the existing partition dates. Pass `candidates` to check only those and avoid a full listing."""
        if candidates is not None:
            return {
                date for date in candidates if (self.root / f"date={date}").exists()
            }
        partition_specs = (name.partition("=") for name in self.root.names())
        return {
            dt.date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == "date"
        }

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table. If `dates` is given, only those partitions are listed and read."""
        existing_dates = self.dates(dates)
        if not existing_dates:
            return create_empty_df(self.root.spark, self.schema)
        partitions = (
            [] if dates is None else [f"date={date}" for date in sorted(existing_dates)]
        )
        return read_parquet(self.root, self.schema, *partitions).filter(
            "symbol IS NOT NULL"
        )

    def replace_days(self, df: DataFrame, day_keys: DataFrame) -> None:
        """Replace the rows for each (symbol, date) in `day_keys` with `df`, preserving other symbols on those dates."""
        df = df.select(*self.columns)
        if not self.dates():
            self._write(df)
            return
        day_keys, dates = materialize_with_dates(day_keys.select(*DAY_KEY).distinct())
        existing_dates = self.dates(dates)
        unchanged_rows = lookup(
            self.read(existing_dates),
            day_keys,
            DAY_KEY,
            spread_by=self.order[-1],
            how="left_anti",
        )
        merged, non_empty_dates = materialize_with_dates(df.unionByName(unchanged_rows))
        empty_dates = lit(sorted(existing_dates - non_empty_dates)).cast("array<date>")
        tombstones = df.sparkSession.range(1).select(explode(empty_dates).alias("date"))
        self._write(merged.unionByName(tombstones, allowMissingColumns=True))

    def _write(self, df: DataFrame) -> None:
        # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
        sorted_rows = df.hint("rebalance", "date").sortWithinPartitions(
            "date", *self.order
        )
        write_parquet(sorted_rows, self.root, "date", mode="overwrite")
