"""Queries over the manifests and reports of previous runs, whose fields are still unparsed strings."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    month,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tickledger.functions import parsing
from tickledger.functions.names import parse_daily_file_name
from tickledger.functions.parsing import STATUSES, parse_row_count
from tickledger.operators.calendar import (
    date_range_aggs,
    fill_missing_days,
    with_trading_flag,
)
from tickledger.operators.keyed import latest
from tickledger.operators.slices import slice_rows
from tickledger.operators.validation import CALENDAR_FLAGS
from tickledger.schemas import DAY_KEY

ISSUE_KEY = (*DAY_KEY, "issue")

# The latest run takes precedence regardless of load order. Within a run, the last line takes precedence.
MANIFEST_ORDER = ("run_id", "entry_id")
REPORT_ORDER = ("run_id", "line_id")


def get_latest_manifest(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest full manifest row for each day, plus any `extra_aggs` over all of that day's rows."""
    return latest(history, DAY_KEY, MANIFEST_ORDER, *extra_aggs)


def get_latest_manifest_fields(history: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` and a numeric `rows` from each day's latest manifest row, pruning columns before the shuffle."""
    projected = history.select(
        *DAY_KEY, *MANIFEST_ORDER, parse_row_count().alias("rows"), *fields
    )
    return get_latest_manifest(projected).drop(*MANIFEST_ORDER)


def get_latest_report(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row per day and issue, including issues that later runs no longer report."""
    return latest(history, ISSUE_KEY, REPORT_ORDER, *extra_aggs)


def get_open_issues(reports: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the issues from each day's latest run, with the `first_run_id` that reported each one.

    `reports` may already have a `first_run_id` column, so a previous result can be merged in incrementally.
    """
    first_run_id = (
        least("first_run_id", "run_id")
        if "first_run_id" in reports.columns
        else col("run_id")
    )
    issues = reports.withColumn("_since", first_run_id).drop("first_run_id")
    latest_issues = get_latest_report(
        issues, F.min("_since").alias("first_run_id")
    ).drop("_since")
    runs = reports.select(*DAY_KEY, "run_id").union(
        manifests.select(*DAY_KEY, "run_id")
    )
    latest_runs = runs.groupBy(*DAY_KEY).agg(F.max("run_id").alias("run_id"))
    return latest_issues.join(latest_runs, [*DAY_KEY, "run_id"], "left_semi")


def parse_manifest_fields(manifest: DataFrame) -> DataFrame:
    """Parse manifest fields to typed values and add missing-hour and warning counts. Malformed values become null."""
    return manifest.withColumns(
        {
            "rows": parse_row_count(),
            **{
                field: parsing.parse_count(field)
                for field in ("dup_ts_count", "dropped_dupes")
            },
            **{
                field: parsing.parse_manifest_time(field)
                for field in ("min_ts", "max_ts")
            },
            **{field: parsing.parse_flag(field) for field in CALENDAR_FLAGS},
            "status": parsing.parse_status("status"),
            "missing_count": parsing.integer_list_length("missing_hours"),
            "warning_count": parsing.string_list_length("warnings"),
        }
    )


def status_count_aggs() -> list[Column]:
    """Return aggregates over manifest rows for `days`, the day count per status, and `total_ticks`."""
    status = col("status")
    return [
        count("*").alias("days"),
        *(
            count_if(status == status_name).alias(f"{status_name}_days")
            for status_name in STATUSES
        ),
        (count("*") - count_if(status.isin(*STATUSES))).alias("other_days"),
        zeroifnull(F.sum("rows")).alias("total_ticks"),
    ]


def summarize_status(manifests: DataFrame, reports: DataFrame) -> DataFrame:
    """Count days per status, ticks and reported issues by symbol. The grand total row has a null symbol."""
    days = (
        get_latest_manifest_fields(manifests, "status")
        .groupBy("symbol")
        .agg(*status_count_aggs(), *date_range_aggs())
    )
    issues = (
        reports.select(*ISSUE_KEY)
        .distinct()
        .groupBy("symbol")
        .agg(count("*").alias("issue_rows"))
    )
    count_cols = [
        name
        for name in days.columns
        if name not in ("symbol", "first_date", "last_date")
    ]
    return (
        days.join(issues, "symbol", "left")
        .rollup("symbol")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*count_cols, "issue_rows")
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def find_non_ok_days(manifests: DataFrame) -> DataFrame:
    """Return the days whose latest status is not exactly `ok`, with the number of `runs` that covered them."""
    fields = ("rows", "missing_hours", "status", "warnings")
    run_count = count_distinct("run_id").alias("runs")
    current = get_latest_manifest(
        manifests.select(*DAY_KEY, *MANIFEST_ORDER, *fields), run_count
    )
    return (
        current.filter("status IS DISTINCT FROM 'ok'")
        .withColumn("rows", parse_row_count())
        .drop(*MANIFEST_ORDER)
    )


def get_all_day_statuses(manifests: DataFrame) -> DataFrame:
    """Return the latest status of every day in each symbol's date range, including days that no run covered."""
    fields = ("missing_hours", "dup_ts_count", "is_weekend", "is_us_holiday", "status")
    manifest_days = get_latest_manifest_fields(manifests, *fields).withColumn(
        "in_manifest", lit(True)
    )
    all_days = fill_missing_days(manifest_days).fillna(
        {"in_manifest": False, "rows": 0}
    )
    return all_days.select(*DAY_KEY, "in_manifest", "rows", *fields)


def diff_reruns(manifests: DataFrame) -> DataFrame:
    """Compare each day's status and tick count between consecutive runs."""
    entries = manifests.select(
        *DAY_KEY, *MANIFEST_ORDER, parse_row_count().alias("rows"), "status"
    )
    runs = latest(entries, (*DAY_KEY, "run_id"), ["entry_id"])
    run_pairs = slice_rows(runs, DAY_KEY, ["run_id"], like=manifests).with_previous(
        "rows", "status"
    )
    old_rank, new_rank = (
        array_position(lit(list(STATUSES)), col(name))
        for name in ("previous.status", "status")
    )
    both_known = (old_rank > 0) & (new_rank > 0)
    outcome = when(
        both_known,
        when(new_rank < old_rank, "improved")
        .when(new_rank > old_rank, "worsened")
        .otherwise("same"),
    )
    return run_pairs.filter("previous IS NOT NULL").select(
        *DAY_KEY,
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        col("previous.status").alias("old_status"),
        col("status").alias("new_status"),
        outcome.otherwise("unknown").alias("outcome"),
        expr("rows - previous.rows AS rows_change"),
    )


def summarize_quality_by_period(manifests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Roll up the share of `ok` trading days by symbol, year and month. Null keys mark subtotal and total rows."""
    days = with_trading_flag(get_latest_manifest_fields(manifests, "status"), holidays)
    trading_days = count_if("is_trading_day")
    ok_days = expr("count_if(is_trading_day AND status = 'ok')")
    return (
        days.withColumns({"year": year("date"), "month": month("date")})
        .rollup("symbol", "year", "month")
        .agg(
            count("*").alias("days"),
            trading_days.alias("trading_days"),
            ok_days.alias("good_days"),
            try_divide(ok_days, trading_days).alias("good_share"),
            F.sum("rows").alias("ticks"),
        )
    )


def parse_daily_file_entries(listing: DataFrame) -> DataFrame:
    """Filter a directory listing to files that exactly match the daily name pattern, adding their symbol and date."""
    daily_files = (
        listing.filter("is_file")
        .withColumns(parse_daily_file_name("file_name"))
        .filter("date IS NOT NULL")
    )
    return daily_files.select(
        *DAY_KEY, "file_name", "size_bytes", "modified_at", "listing_id"
    )


def get_latest_daily_files(listing: DataFrame) -> DataFrame:
    """Return the latest listing entry for each daily file."""
    return latest(parse_daily_file_entries(listing), DAY_KEY, ["listing_id"]).drop(
        "listing_id"
    )


def with_extension_flag(files: DataFrame, extension_from: dt.date) -> DataFrame:
    """Add `is_extension`, which marks files that extend the archive (dated on or after `extension_from`)."""
    return files.withColumn("is_extension", col("date") >= extension_from)


def compare_with_files(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile manifests with daily files per symbol: expected ticks, files not in a manifest, and missing files."""
    files = get_latest_daily_files(listing).select(
        *DAY_KEY, lit(True).alias("has_file")
    )
    days = get_latest_manifest_fields(manifests).join(files, list(DAY_KEY), "full")
    return (
        days.withColumn("is_lost", expr("has_file IS NULL AND rows > 0"))
        .groupBy("symbol")
        .agg(
            expr("count(has_file) AS file_days"),
            expr("zeroifnull(sum(rows) FILTER (WHERE has_file)) AS expected_rows"),
            expr("count_if(rows IS NULL) AS unlisted_files"),
            expr("count_if(is_lost) AS lost_days"),
            expr("zeroifnull(sum(rows) FILTER (WHERE is_lost)) AS lost_rows"),
        )
    )
