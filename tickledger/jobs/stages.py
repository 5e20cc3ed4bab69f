"""Jobs that build the derived tables: clean ticks, per-second bars, coarser bars and market events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, when, zeroifnull

from tickledger.functions.quotes import is_valid_tick
from tickledger.jobs.checks import count_rows, require_equal_counts
from tickledger.jobs.ingest import DEFAULT_OPTIONS, IngestOptions
from tickledger.limits import (
    DEFAULT_LIMITS,
    DEFAULT_THRESHOLDS,
    EventThresholds,
    QuoteLimits,
)
from tickledger.operators import events as event_rules
from tickledger.operators.bars import (
    build_multi_resolution_bars,
    second_bars,
    build_second_bars_from_raw,
)
from tickledger.operators.cleaning import (
    merge_duplicates,
    get_valid_ticks,
    with_rejection_reasons,
)
from tickledger.operators.events import EVENT_TYPES, detect_market_events
from tickledger.operators.keyed import latest, filter_by_days, filter_by_symbols
from tickledger.schemas import (
    DAILY_TICKS_SCHEMA,
    DAY_KEY,
    EVENTS_SCHEMA,
    SECOND_BARS_SCHEMA,
    TICK_ORDER,
)
from tickledger.sources.day_store import DatePartitionedTable, collect_distinct_dates
from tickledger.sources.folders import Folder
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import read_parquet, write_metrics, write_parquet
from tickledger.workspace import materialize


@dataclass(frozen=True)
class StageReport:
    """Result of `run_stages`: which folders exist, and stage row counts per symbol and day (None on a dry run)."""

    folders_exist: dict[str, bool]
    account: DataFrame | None = None


def second_bars_table(folder: Folder) -> DatePartitionedTable:
    """Return the per-second bars table stored in `folder`."""
    return DatePartitionedTable(folder, SECOND_BARS_SCHEMA, ["symbol", "ts_second"])


def events_table(folder: Folder) -> DatePartitionedTable:
    """Return the market events table stored in `folder`."""
    return DatePartitionedTable(
        folder, EVENTS_SCHEMA, ["symbol", "ts_second", "event_type"]
    )


def write_second_bars(
    ticks: DataFrame, table: DatePartitionedTable, limits: QuoteLimits = DEFAULT_LIMITS
) -> int:
    """Overwrite the per-second bars for the symbols and dates in `ticks`.

    Return the number of invalid or duplicate ticks dropped, which is also recorded in the table's `_last_run.json`.
    """
    totals = Observation()
    metrics = zeroifnull(F.sum("rows")).alias("raw"), collect_set("date").alias("dates")
    days = materialize(count_rows(ticks, DAY_KEY).observe(totals, *metrics))
    raw_count = totals.get["raw"]
    dates = totals.get["dates"]
    has_existing_partitions = bool(table.dates(dates))
    table.replace_days(build_second_bars_from_raw(ticks, limits, days), days)
    bars = table.read(dates)
    if has_existing_partitions:
        bars = filter_by_days(bars, days, "ts_second")
    dropped_count = raw_count - bars.agg(zeroifnull(F.sum("ticks"))).first()[0]
    write_metrics(
        table.root / "_last_run.json", ticks=raw_count, left_out=dropped_count
    )
    return dropped_count


def write_events(
    bars: DataFrame,
    table: DatePartitionedTable,
    thresholds: EventThresholds = DEFAULT_THRESHOLDS,
    days: DataFrame | None = None,
) -> None:
    """Overwrite the events for the symbols and dates in `bars`, and clear those of any `days` that now have no bars.

    `bars` should contain each symbol's full history, because every bar is compared with the previous one.
    """
    days_to_replace = (
        bars if days is None else bars.select(*DAY_KEY).union(days.select(*DAY_KEY))
    )
    table.replace_days(detect_market_events(bars, thresholds), days_to_replace)


def refresh_stages(
    blobs: DataFrame,
    bar_table: DatePartitionedTable,
    event_table: DatePartitionedTable,
    options: IngestOptions = DEFAULT_OPTIONS,
    thresholds: EventThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Incrementally refresh bars and events for every day with records in `blobs`. Return the changed events.

    Only the date partitions of those days, and of the next day with bars after each, are rewritten. The refresh is
    idempotent and leaves both tables in the same state as a full rebuild.
    """
    with options.decoded(blobs) as (ticks, _):
        days = materialize(ticks.together().select(*DAY_KEY).distinct())
        # Only the closes of unchanged days are needed, so read them before writing the new bars.
        closes = _read_nearby_closes(days, bar_table)
        valid_ticks = merge_duplicates(
            ticks.then(lambda df: df.filter(is_valid_tick(options.limits)))
        )
        bar_table.replace_days(valid_ticks.then(second_bars).together(), days)

    affected = materialize(
        event_rules.find_affected_periods(closes, days).select(*DAY_KEY)
    )
    dates = collect_distinct_dates(affected)

    def read_affected_days(table: DatePartitionedTable) -> DataFrame:
        return filter_by_days(table.read(dates), affected, "ts_second")

    previous_events = materialize(read_affected_days(event_table))
    event_table.replace_days(
        event_rules.detect_period_events(
            read_affected_days(bar_table), closes, affected, thresholds
        ),
        affected,
    )
    return materialize(
        event_rules.diff_events(previous_events, read_affected_days(event_table))
    )


def _read_nearby_closes(days: DataFrame, bar_table: DatePartitionedTable) -> DataFrame:
    def read_daily_closes(dates: list) -> DataFrame:
        bars = bar_table.read(dates).select(
            *DAY_KEY, "ts_second", "close", "max_spread"
        )
        return materialize(
            latest(filter_by_symbols(bars, days, "ts_second"), DAY_KEY, ["ts_second"])
        )

    return event_rules.read_adjacent_closes(
        days, collect_distinct_dates(days), bar_table.dates(), read_daily_closes
    )


def run_stages(
    ticks_folder: Folder,
    bars_folder: Folder,
    events_folder: Folder,
    limits: QuoteLimits = DEFAULT_LIMITS,
    thresholds: EventThresholds = DEFAULT_THRESHOLDS,
    *,
    dry_run: bool = True,
) -> StageReport:
    """Run the pipeline from ticks to per-second bars to events. A dry run only creates the output folders.

    Each stage overwrites whole days, so an interrupted run can be completed by rerunning it.
    """
    bars_folder.create()
    events_folder.create()
    folders_exist = {
        "ticks": ticks_folder.exists(),
        "seconds": bars_folder.exists(),
        "events": events_folder.exists(),
    }
    if dry_run:
        return StageReport(folders_exist)

    raw_ticks = ticks_folder.spark.read.schema(DAILY_TICKS_SCHEMA).parquet(
        ticks_folder.path
    )
    write_second_bars(raw_ticks, second_bars_table(bars_folder), limits)
    bars = second_bars_table(bars_folder).read()
    write_events(bars, events_table(events_folder), thresholds, days=raw_ticks)
    return StageReport(
        folders_exist,
        _reconcile_stage_counts(raw_ticks, bars, events_table(events_folder).read()),
    )


def _reconcile_stage_counts(
    ticks: DataFrame, bars: DataFrame, events: DataFrame
) -> DataFrame:
    tick_counts = ticks.groupBy(*DAY_KEY).agg(count("*").alias("raw_ticks"))
    bar_counts = bars.groupBy(*DAY_KEY).agg(
        F.sum("ticks").alias("valid_ticks"), count("*").alias("bars")
    )
    event_counts = events.groupBy(*DAY_KEY).agg(
        *(
            count_if(col("event_type") == event_type).alias(f"{event_type}s")
            for event_type in EVENT_TYPES
        )
    )
    return (
        tick_counts.join(bar_counts, list(DAY_KEY), "left")
        .join(event_counts, list(DAY_KEY), "left")
        .fillna(0)
    )


def publish_bars(
    ticks: DataFrame, output: VersionedOutput, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Publish and return one-minute, five-minute, hourly and daily bars, partitioned by `width_seconds`."""
    bars = build_multi_resolution_bars(get_valid_ticks(ticks, limits))
    with output.publish() as folder:
        write_parquet(
            bars.sortWithinPartitions("width_seconds", "symbol", "bar_start"),
            folder,
            "width_seconds",
        )
    return read_parquet(folder, bars.schema.toDDL())


def quarantine(
    ticks: DataFrame, output: VersionedOutput, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Publish all ticks unchanged to `verdict=accepted` and `verdict=rejected` partitions. Return the rejected ticks."""
    verdict = when(col("reasons") == "", "accepted").otherwise("rejected")
    classified = with_rejection_reasons(ticks, limits).withColumn("verdict", verdict)
    with output.publish() as folder:
        write_parquet(
            classified.sortWithinPartitions("verdict", *DAY_KEY, *TICK_ORDER),
            folder,
            "verdict",
        )
        stored_ticks = read_parquet(
            folder, f"{DAILY_TICKS_SCHEMA}, reasons string, verdict string"
        )
        require_equal_counts(
            DAY_KEY,
            source=count_rows(ticks, DAY_KEY),
            written=count_rows(stored_ticks, DAY_KEY),
        )
    return stored_ticks.filter("verdict = 'rejected'").drop("verdict")
