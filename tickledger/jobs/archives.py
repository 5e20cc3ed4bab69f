"""Jobs that build, audit, split and extend archives. Inputs are never modified, and row counts are reconciled."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit

from tickledger.errors import IntegrityError, MissingInputError
from tickledger.functions.names import daily_file_name
from tickledger.jobs.checks import count_rows, require_equal_counts
from tickledger.jobs.records import (
    RunSummary,
    replace_records,
    summarize_run,
    update_records,
)
from tickledger.limits import DEFAULT_LIMITS, QuoteLimits
from tickledger.operators import archives
from tickledger.operators.archive_layout import DayRangePartitioning
from tickledger.operators.calendar import date_range_aggs, fill_missing_days
from tickledger.operators.cleaning import without_nan
from tickledger.operators.counters import (
    merge_counters,
    control_total_aggs,
    count_distinct_timestamps,
    fault_counter_aggs,
    tick_summary_aggs,
)
from tickledger.operators.day_layout import min_task_count
from tickledger.operators.keyed import (
    lookup,
    filter_by_days,
    filter_by_symbols,
    union_all,
)
from tickledger.operators.reconciliation import compare_counts
from tickledger.operators.validation import assess_days, assess_ticks
from tickledger.schemas import DAILY_TICKS_SCHEMA, DAY_KEY
from tickledger.sources.archive_store import ArchiveStore, Draft
from tickledger.sources.day_store import DailyTickStore
from tickledger.sources.lake import Lake
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import read_parquet, require_non_empty, write_parquet
from tickledger.workspace import min_shuffle_partitions, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Spliced:
    """Result of a splice: the archive read back from storage, with `piece` and `archive_row_id`, and its row counts."""

    ticks: DataFrame
    base_rows: int
    gap_rows: int
    extension_rows: int
    written_rows: int

    def __str__(self) -> str:
        return (
            f"base {self.base_rows} + gap {self.gap_rows} + extension {self.extension_rows}, "
            f"{self.written_rows} rows written"
        )


def rebuild(
    ticks: DataFrame,
    calendar: DataFrame,
    lake: Lake,
    limits: QuoteLimits = DEFAULT_LIMITS,
    *,
    fill_gaps: bool = True,
) -> RunSummary:
    """Rebuild the archives, manifest and report from daily ticks.

    Duplicates are dropped; invalid quotes are kept and reported. Symbols absent from `ticks` keep their existing
    archives and records.
    """
    partitioning = _require_day_ranges(without_nan(ticks), "rebuild from")
    distinct_ts_count = count_if("is_new_instant").alias("instants")
    draft = _write_distinct(
        partitioning,
        lake.archives,
        distinct_ts_count,
        *fault_counter_aggs(limits, lit(True)),
    )

    # Build the manifest from the written archive to avoid caching or reshuffling the ticks.
    partial_counters = [
        draft.contents.drop("archive", "file"),
        partitioning.days.withColumnRenamed("rows", "delivered"),
    ]
    if partitioning.layout.hot_days:
        partial_counters.append(
            count_distinct_timestamps(draft.ticks.filter(partitioning.layout.is_hot()))
        )
    counters = merge_counters(
        union_all(partial_counters, fill_missing=True)
    ).withColumns(
        {
            "dropped_dupes": expr("delivered - rows"),
            "dup_ts_count": expr("rows - instants"),
        }
    )
    assessed_days = materialize(
        assess_days(
            fill_missing_days(counters) if fill_gaps else counters, calendar, limits
        )
    )
    summary = summarize_run(assessed_days)
    _require_equal(archive=draft.rows, manifest=summary.total_ticks)
    lake.archives.publish(draft)
    replace_records(lake, assessed_days, limits)
    return summary


def audit(
    ticks: DataFrame,
    archive: DataFrame,
    calendar: DataFrame,
    lake: Lake,
    limits: QuoteLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Reconcile per-day row counts between existing archives and the cleaned daily ticks, without writing ticks.

    Refresh the manifest and report for symbols whose totals match, and record the rest in `lake.failed_audits`.
    """
    require_non_empty(archive, "archives to verify")
    assessed_days = materialize(assess_ticks(ticks, calendar, limits))
    comparison = materialize(compare_counts(archive, assessed_days))
    mismatches = comparison.filter("NOT symbol_matches").groupBy("symbol")
    lake.failed_audits.publish(
        mismatches.agg(
            *(F.sum(name).alias(name) for name in ("daily_rows", "archive_rows"))
        )
    )
    failures = lake.failed_audits.read()
    update_records(
        lake,
        assessed_days.join(failures, "symbol", "left_anti"),
        limits,
        retract_issues=True,
    )
    if count := failures.count():
        log.warning(
            "%d symbols failed the audit; their totals are in %s",
            count,
            lake.failed_audits.root.path,
        )
    return comparison


def compact(ticks: DataFrame, store: ArchiveStore) -> DataFrame:
    """Compact each symbol's daily ticks, unmodified, into one archive. Return one summary row per archive."""
    partitioning = _require_day_ranges(ticks, "compact")
    draft = store.write(partitioning.by("tick_id"))
    require_equal_counts(DAY_KEY, source=partitioning.days, written=draft.contents)
    store.publish(draft)
    return draft.contents.groupBy("symbol", col("archive").alias("archive_name")).agg(
        *date_range_aggs(),
        count_distinct("date").alias("days"),
        F.sum("rows").alias("rows"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def split(
    archive: DataFrame, store: DailyTickStore, quarantine_output: VersionedOutput
) -> DataFrame:
    """Split an archive by UTC day, preserving row order and overwriting those days. Return one summary row per day.

    Rows with a null timestamp are published to `quarantine_output` and summarized under a null date.
    Each day's `file_name` matches the name used by `named_files.export_daily_files`.
    """
    ticks = archives.as_daily_ticks(archive)
    source_counts = materialize(count_rows(ticks, DAY_KEY))
    store.replace_days(ticks.filter("timestamp_utc IS NOT NULL"), ["tick_id"])
    quarantined_ticks = _quarantine_null_timestamps(ticks, quarantine_output)

    stored_ticks = filter_by_days(store.read(), source_counts)
    day_stats = materialize(
        stored_ticks.unionByName(quarantined_ticks)
        .groupBy(*DAY_KEY)
        .agg(*tick_summary_aggs())
    )
    require_equal_counts(DAY_KEY, source=source_counts, written=day_stats)
    return day_stats.select(
        *DAY_KEY, daily_file_name().alias("file_name"), "rows", "min_ts", "max_ts"
    )


def splice(
    archive: DataFrame,
    ticks: DataFrame,
    plan: archives.Splice,
    store: ArchiveStore,
    gap: DataFrame | None = None,
) -> Spliced:
    """Publish new archives with a missing day inserted and newer days appended.

    Both come from the daily `ticks`, unless `gap` supplies the missing day separately in the archive schema.
    """
    if gap is not None:
        gap_ticks = archives.as_daily_ticks(gap).withColumn("date", lit(plan.gap_day))
        ticks = ticks.filter(col("date") != plan.gap_day).unionByName(gap_ticks)
    sizes = materialize(archives.compute_splice_sizes(archive, ticks, plan))
    counts = (
        sizes.agg(
            *(
                F.sum(name).alias(name)
                for name in sizes.columns
                if name.endswith("_rows")
            )
        )
        .first()
        .asDict()
    )
    if empty_inputs := [
        name.removesuffix("_rows") for name, count in counts.items() if not count
    ]:
        raise MissingInputError(
            f"Nothing to splice: no rows in {', '.join(empty_inputs)}"
        )

    partitioning = DayRangePartitioning.of_counts(
        archives.build_splice_pieces(archive, ticks, plan, sizes), sizes
    )
    draft = store.write(
        partitioning.by("piece", "tick_id").withColumn("date", col("own_date")),
        extra=["piece"],
    )
    store.publish(draft)
    result = Spliced(store.read_published(draft), **counts, written_rows=draft.rows)
    if result.written_rows == sum(counts.values()):
        log.info("Spliced %s", result)
    else:
        log.warning("The splice does not add up: %s", result)
    return result


def merge_days(
    archive: DataFrame,
    ticks: DataFrame,
    store: ArchiveStore,
    quarantine_output: VersionedOutput,
) -> DataFrame:
    """Upsert whole days from the daily files and publish the merged archives. Return one row per day written."""
    sources = materialize(archives.resolve_day_sources(archive, ticks))
    partitioning = DayRangePartitioning.of(
        archives.merge_days_by_source(archive, ticks, sources)
    )
    draft = _write_distinct(partitioning, store)
    day_stats = merge_counters(draft.contents.drop("archive", "file"))
    _quarantine_null_timestamps(archives.as_daily_ticks(archive), quarantine_output)
    store.publish(draft)
    return day_stats.join(sources, list(DAY_KEY)).select(
        *DAY_KEY, "source", "rows", "replaced_rows", "min_ts", "max_ts"
    )


def _require_day_ranges(ticks: DataFrame, operation: str) -> DayRangePartitioning:
    partitioning = DayRangePartitioning.of(ticks)
    if not partitioning.layout.rows:
        raise MissingInputError(f"There are no daily ticks to {operation}")
    return partitioning


def _write_distinct(
    partitioning: DayRangePartitioning, store: ArchiveStore, *aggregates: Column
) -> Draft:
    """Write deduplicated ticks and verify the files against the control totals observed after deduplication."""
    control_totals = Observation()
    deduplicated = partitioning.distinct_by_time().observe(
        control_totals, *control_total_aggs(lit(1))
    )
    # Hot (skewed) days are deduplicated by an aggregation, whose parallelism comes from the session config.
    with min_shuffle_partitions(
        deduplicated.sparkSession, min_task_count(partitioning.layout.hot_rows)
    ):
        draft = store.write(deduplicated, *aggregates, extra=["is_new_instant"])
    if partitioning.layout.rows:
        _require_equal(archive=draft.rows, cleaned=control_totals.get["rows"])
        _require_equal(
            archive_by_day=draft.by_day, cleaned_by_day=control_totals.get["by_day"]
        )
    return draft


def _require_equal(**counts: int) -> None:
    if len(set(counts.values())) > 1:
        raise IntegrityError(f"Row counts differ: {counts}")


def _quarantine_null_timestamps(ticks: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish ticks with a null timestamp to `output` and return them as read back from storage.

    New rows overwrite the quarantined rows of the same symbol. Symbols with no new rows keep their existing ones.
    """
    null_ts_ticks = ticks.filter("timestamp_utc IS NULL")
    previous = output.latest()
    if previous is not None:
        symbols = materialize(null_ts_ticks.select("symbol").distinct())
        retained = lookup(
            read_parquet(previous, DAILY_TICKS_SCHEMA),
            symbols,
            ["symbol"],
            spread_by="tick_id",
            how="left_anti",
        )
        null_ts_ticks = retained.unionByName(null_ts_ticks.select(*retained.columns))
    with output.publish() as folder:
        write_parquet(null_ts_ticks, folder)
    stored_ticks = read_parquet(folder, DAILY_TICKS_SCHEMA)
    newly_quarantined = (
        stored_ticks if previous is None else filter_by_symbols(stored_ticks, symbols)
    )
    if count := newly_quarantined.count():
        log.warning(
            "%d ticks without a timestamp were set aside in %s", count, folder.path
        )
    return newly_quarantined
