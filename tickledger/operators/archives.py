"""Inspect combined archives, and build new ones from existing archives and daily files."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from tickledger.errors import ConfigurationError
from tickledger.functions.clock import utc_date, utc_hour
from tickledger.functions.hours import has_hour
from tickledger.operators.calendar import date_range_aggs
from tickledger.operators.cleaning import measure_arrival_order, keep_first_occurrences
from tickledger.operators.coverage import compute_day_coverage
from tickledger.operators.keyed import top_n_per_key, lookup, filter_by_days
from tickledger.operators.slices import slice_rows
from tickledger.schemas import DAY_KEY, QUOTE_COLUMNS
from tickledger.workspace import materialize

BASE_HEAD, GAP, BASE_TAIL, EXTENSION = range(4)


@dataclass(frozen=True)
class Splice:
    """The daily files to add to an archive: `gap_day`, inserted before `cutoff`, and all days from `extension_from`."""

    gap_day: dt.date
    cutoff: dt.datetime
    extension_from: dt.date

    def __post_init__(self) -> None:
        if self.cutoff.tzinfo is None:
            raise ConfigurationError("The cutoff needs a time zone")
        if self.gap_day >= self.extension_from:
            raise ConfigurationError(
                "The gap day must lie before the first extension day"
            )

    def incoming(self, ticks: DataFrame) -> DataFrame:
        """Select the daily ticks to add and tag each with its `piece`."""
        is_gap = col("date") == self.gap_day
        selected = ticks.filter(is_gap | (col("date") >= self.extension_from))
        return selected.withColumn("piece", when(is_gap, GAP).otherwise(EXTENSION))


def with_utc_date(archive: DataFrame) -> DataFrame:
    """Derive `date` from the timestamp, since archives have no file date. A null timestamp gives a null date."""
    return archive.withColumn("date", utc_date("timestamp_utc"))


def as_daily_ticks(archive: DataFrame) -> DataFrame:
    """Convert archive rows to the daily tick schema, using the stored order as the arrival order."""
    return with_utc_date(archive).select(
        col("archive_row_id").alias("tick_id"), *DAY_KEY, *QUOTE_COLUMNS
    )


def head(archive: DataFrame, count: int = 12) -> DataFrame:
    """Return the first `count` rows per symbol, numbered by `position` in stored order."""
    return _take_rows(archive, [asc("archive_row_id")], count)


def tail(archive: DataFrame, count: int = 12) -> DataFrame:
    """Return the last `count` rows per symbol, numbered by `position` in stored order."""
    return _take_rows(archive, [desc("archive_row_id")], count)


def sample(archive: DataFrame, count: int = 12, seed: int = 42) -> DataFrame:
    """Sample each symbol uniformly without replacement, numbering the rows by `position` in stored order.

    Rows are ranked by a seeded hash of their id, so the sample does not depend on partitioning.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), "symbol", "archive_row_id")
    return _take_rows(archive, [row_hash, asc("archive_row_id")], count)


def _take_rows(archive: DataFrame, sort_cols: list[Column], count: int) -> DataFrame:
    top_rows = top_n_per_key(
        archive, "symbol", sort_cols, count, spread_by="archive_row_id"
    )
    stored_order = Window.partitionBy("symbol").orderBy("archive_row_id")
    return top_rows.withColumn("position", row_number().over(stored_order))


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return each symbol's row count, time range, day count, and whether its rows are stored in time order."""
    time_stats = archive.groupBy("symbol").agg(
        F.min("timestamp_utc").alias("min_ts"),
        F.max("timestamp_utc").alias("max_ts"),
        count_distinct(utc_date("timestamp_utc")).alias("days"),
    )
    return (
        measure_arrival_order(slice_rows(archive, ["symbol"], ["archive_row_id"]))
        .join(time_stats, "symbol")
        .select(
            "symbol",
            "rows",
            "null_timestamps",
            "min_ts",
            "max_ts",
            "days",
            "backward_steps",
            "is_sorted",
        )
    )


def compute_splice_sizes(
    archive: DataFrame, ticks: DataFrame, splice: Splice
) -> DataFrame:
    """Return total and per-source row counts, the date range and the base's `cut` per day of `build_splice_pieces`."""
    piece = col("piece")
    reaches_cutoff = (piece == BASE_HEAD) & (col("timestamp_utc") >= splice.cutoff)
    sources = {"base_rows": BASE_HEAD, "gap_rows": GAP, "extension_rows": EXTENSION}
    sizes = (
        _union_splice_inputs(archive, ticks, splice)
        .groupBy("symbol", _extension_date().alias("day"))
        .agg(
            F.count("*").alias("rows"),
            *(
                count_if(piece == source).alias(name)
                for name, source in sources.items()
            ),
            *date_range_aggs(),
            F.min(when(reaches_cutoff, col("tick_id"))).alias("cut"),
        )
    )
    return sizes.withColumnRenamed("day", "date")


def build_splice_pieces(
    archive: DataFrame, ticks: DataFrame, splice: Splice, sizes: DataFrame
) -> DataFrame:
    """Return all splice rows with the sort key (`date`, `piece`, `tick_id`). `date` is null except in the extension.

    `own_date` holds each row's actual date. The base is split before its first row at or after the cutoff, preserving
    its stored order even if that is not chronological. If there is no such row, the gap follows the entire base.
    """
    split_points = sizes.filter("cut IS NOT NULL").select("symbol", "cut")
    rows = lookup(
        _union_splice_inputs(archive, ticks, splice),
        split_points,
        ["symbol"],
        spread_by="tick_id",
        how="left",
    )
    in_tail = (col("piece") == BASE_HEAD) & (col("tick_id") >= col("cut"))
    piece = when(in_tail, BASE_TAIL).otherwise(col("piece"))
    return rows.withColumns(
        {"piece": piece, "own_date": col("date"), "date": _extension_date()}
    ).drop("cut")


def _union_splice_inputs(
    archive: DataFrame, ticks: DataFrame, splice: Splice
) -> DataFrame:
    base = as_daily_ticks(archive).withColumn("piece", lit(BASE_HEAD))
    return base.union(
        splice.incoming(ticks).select(
            *(col(field.name).cast(field.dataType) for field in base.schema)
        )
    )


def _extension_date() -> Column:
    return when(col("piece") == EXTENSION, col("date"))


def resolve_day_sources(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Choose each day's `source` for a merge, preferring daily files. `replaced_rows` counts overwritten archive rows."""
    archived = (
        with_utc_date(archive)
        .filter("date IS NOT NULL")
        .select(*DAY_KEY, lit(False).alias("is_daily"))
    )
    rows = archived.union(ticks.select(*DAY_KEY, lit(True)))
    return rows.groupBy(*DAY_KEY).agg(
        expr("if(bool_or(is_daily), 'daily', 'archive') AS source"),
        expr("if(bool_or(is_daily), count_if(NOT is_daily), 0) AS replaced_rows"),
    )


def merge_days_by_source(
    archive: DataFrame, ticks: DataFrame, sources: DataFrame
) -> DataFrame:
    """Merge archive and daily ticks, taking each day entirely from the source chosen by `resolve_day_sources`."""
    archive_ticks = filter_by_days(
        as_daily_ticks(archive), sources.filter("source = 'archive'")
    )
    return archive_ticks.unionByName(ticks.select(*archive_ticks.columns))


def find_recoverable_ticks(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the deduplicated archive rows that fall in hours missing from the daily files."""
    incomplete_days = materialize(
        compute_day_coverage(ticks).filter("missing_mask <> 0")
    )
    candidates = lookup(
        as_daily_ticks(archive), incomplete_days, DAY_KEY, spread_by="tick_id"
    )
    hour = utc_hour("timestamp_utc")
    recovered = keep_first_occurrences(
        candidates.filter(has_hour("missing_mask", hour))
    )
    return recovered.select(
        col("tick_id").alias("archive_row_id"),
        *DAY_KEY,
        hour.alias("hour"),
        *QUOTE_COLUMNS,
    )
