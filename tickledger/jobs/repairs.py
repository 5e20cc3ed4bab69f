"""Jobs that repair stored ticks using older archives, landed downloads and exports from other tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tickledger.functions.clock import utc_date, utc_hour
from tickledger.functions.quotes import nan_to_null
from tickledger.jobs.checks import count_rows, require_equal_counts
from tickledger.jobs.ingest import DEFAULT_OPTIONS, IngestOptions
from tickledger.operators import archives, coverage
from tickledger.operators.archive_layout import DayRangePartitioning
from tickledger.operators.calendar import date_range_aggs
from tickledger.operators.cleaning import (
    aggregate_copies,
    cast_numeric_columns,
    deduplicate_ticks,
    with_day_position,
    with_utc_timestamps,
)
from tickledger.operators.counters import merge_counters
from tickledger.operators.day_layout import split_days
from tickledger.operators.decoding import current_bodies, unpack_bodies
from tickledger.operators.keyed import lookup, filter_by_days, union_all
from tickledger.operators.reconciliation import detect_swapped_volumes
from tickledger.schemas import DAILY_TICKS_SCHEMA, DAY_KEY, HOUR_KEY, column_names
from tickledger.sources.archive_store import ArchiveStore
from tickledger.sources.day_store import DailyTickStore
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import write_parquet
from tickledger.workspace import materialize


def backfill(ticks: DataFrame, archive: DataFrame, store: DailyTickStore) -> DataFrame:
    """Backfill empty hours from the archive, rewriting only the affected days. Return the recovered rows."""
    recovered_ticks = materialize(archives.find_recoverable_ticks(archive, ticks))
    _add_ticks_to_days(ticks, archives.as_daily_ticks(recovered_ticks), store)
    return recovered_ticks


def reload_hours(
    ticks: DataFrame,
    blobs: DataFrame,
    calendar: DataFrame,
    store: DailyTickStore,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Backfill unexplained missing hours from previously downloaded payloads, rewriting only the affected days.

    Ticks already stored for their day are skipped. Return one row per hour that gained a tick timestamped in that
    hour, with the payload's `blob_id` and its number of `records`.
    """
    gaps = materialize(
        coverage.find_day_gaps(ticks, calendar, options.limits).filter("gap_mask <> 0")
    )
    payloads = materialize(
        current_bodies(
            coverage.inspect_gap_downloads(gaps, blobs).filter("records > 0")
        )
    )
    incoming = options.ticks_of(unpack_bodies(payloads)).withColumn("is_new", lit(True))
    existing = filter_by_days(ticks, payloads.select(*DAY_KEY).distinct()).withColumn(
        "is_new", lit(False)
    )
    deduplicated = aggregate_copies(
        incoming.unionByName(existing),
        bool_and("is_new").alias("is_new"),
        compared=nan_to_null,
    )
    new_ticks = materialize(deduplicated.filter("is_new"))
    _add_ticks_to_days(ticks, new_ticks, store)

    same_day_ticks = new_ticks.filter(utc_date("timestamp_utc") == col("date"))
    filled_hours = same_day_ticks.select(
        *DAY_KEY, utc_hour("timestamp_utc").alias("hour")
    ).distinct()
    return payloads.join(filled_hours, list(HOUR_KEY), "left_semi").select(
        *HOUR_KEY, "blob_id", "records"
    )


def import_external_ticks(
    raw_ticks: DataFrame,
    id_col: str,
    store: DailyTickStore,
    quarantine: VersionedOutput,
) -> DataFrame:
    """Parse and deduplicate ticks exported as text by another tool, and write the UTC days missing from the store.

    Return `source_rows` per symbol and day, with four counts that must sum to it: `rejected_rows` (unparseable),
    `skipped_rows` (day already stored), `duplicate_rows` and `stored_rows` (read back from the store).
    Rejected and skipped rows are published unchanged to `quarantine`, with their outcome in the `fate` column.
    """
    parsed = cast_numeric_columns(
        with_utc_timestamps(raw_ticks.withColumn("original", struct("*")))
    )
    existing_days = materialize(
        store.read().select(*DAY_KEY, lit(True).alias("is_held")).distinct()
    )
    outcome = when(expr("form = 'invalid' OR failed_columns <> ''"), "rejected").when(
        col("is_held"), "skipped"
    )
    classified = materialize(
        lookup(parsed, existing_days, DAY_KEY, spread_by=id_col, how="left").withColumn(
            "fate", outcome
        )
    )
    with quarantine.publish() as folder:
        write_parquet(
            classified.filter("fate IS NOT NULL").select(
                "original.*", "fate", "form", "failed_columns"
            ),
            folder,
        )

    deduplicated = materialize(
        deduplicate_ticks(
            classified.filter("fate IS NULL").withColumnRenamed(id_col, "tick_id")
        )
    )
    store.replace_days(deduplicated)

    dup_counts = deduplicated.groupBy(*DAY_KEY).agg(
        expr("sum(copies - 1) AS duplicate_rows")
    )
    stored_counts = count_rows(
        filter_by_days(store.read(), dup_counts), DAY_KEY
    ).withColumnRenamed("rows", "stored_rows")
    outcome_aggs = (
        count_if(col("fate") == name).alias(f"{name}_rows")
        for name in ("rejected", "skipped")
    )
    source_counts = classified.groupBy(*DAY_KEY).agg(
        count("*").alias("source_rows"), *outcome_aggs
    )
    summary = materialize(
        merge_counters(
            union_all([source_counts, dup_counts, stored_counts], fill_missing=True)
        ).fillna(0)
    )
    require_equal_counts(
        DAY_KEY,
        source=summary.withColumnRenamed("source_rows", "rows"),
        accounted=summary.withColumn(
            "rows", expr("rejected_rows + skipped_rows + duplicate_rows + stored_rows")
        ),
    )
    return summary


def unswap_volumes(
    archive: DataFrame, ticks: DataFrame, store: ArchiveStore
) -> DataFrame:
    """Publish archives with bid and ask volumes corrected on days where the daily files show they were swapped.

    Row order is preserved. Return the published archives, with `was_swapped` flagging the corrected rows.
    """
    swapped_days = materialize(
        detect_swapped_volumes(archive, ticks)
        .filter("is_swapped")
        .select(*DAY_KEY, "is_swapped")
    )
    archive_ticks = archives.as_daily_ticks(archive)
    corrected = lookup(
        archive_ticks, swapped_days, DAY_KEY, spread_by="tick_id", how="left"
    ).withColumns(
        {
            "was_swapped": isnotnull("is_swapped"),
            "bid_volume": expr("if(is_swapped, ask_volume, bid_volume)"),
            "ask_volume": expr("if(is_swapped, bid_volume, ask_volume)"),
        }
    )
    source_counts = materialize(
        archive_ticks.groupBy("symbol").agg(
            *date_range_aggs(), count("*").alias("rows")
        )
    )
    null_date = {"date": lit(None).cast("date")}
    ordered = DayRangePartitioning.of_counts(
        corrected.withColumns(null_date), source_counts.withColumns(null_date)
    ).by("tick_id")
    draft = store.write(archives.with_utc_date(ordered), extra=["was_swapped"])
    require_equal_counts(["symbol"], source=source_counts, written=draft.contents)
    store.publish(draft)
    return store.read_published(draft)


def _add_ticks_to_days(
    ticks: DataFrame, new_ticks: DataFrame, store: DailyTickStore
) -> None:
    """Overwrite each day in `new_ticks` with the union of its existing and new ticks, in timestamp order.

    `ticks` may be read from `store` itself. The two inputs have unrelated IDs, so `tick_id` is reassigned per day.
    """
    new_ticks = new_ticks.select(*column_names(DAILY_TICKS_SCHEMA))
    merged_ticks = materialize(
        filter_by_days(ticks, new_ticks.select(*DAY_KEY).distinct()).unionByName(
            new_ticks
        )
    )
    renumbered_ticks = with_day_position(split_days(merged_ticks)).withColumn(
        "tick_id", col("position")
    )
    store.replace_days(renumbered_ticks, ["tick_id"])
