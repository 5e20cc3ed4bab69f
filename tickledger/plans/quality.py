"""Data quality queries for the daily tick files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs.records import publish_report
from tickledger.jobs.stages import quarantine
from tickledger.operators import anomalies, cleaning, coverage, validation
from tickledger.operators.counters import compute_day_counters
from tickledger.operators.day_layout import split_days
from tickledger.operators.reconciliation import find_stale_manifest_rows
from tickledger.plans import inputs
from tickledger.schemas import DAY_KEY, QUOTE_COLUMNS
from tickledger.sources.lake import Lake


def _validate_days(
    spark: SparkSession, data_dir: str, *, fill_gaps: bool = True
) -> DataFrame:
    calendar = inputs.calendar(spark, data_dir)
    return validation.assess_ticks(
        inputs.ticks(spark, data_dir), calendar, fill_gaps=fill_gaps
    )


def _find_tick_issues(
    spark: SparkSession, data_dir: str, rules: Sequence[validation.Rule]
) -> DataFrame:
    counters = compute_day_counters(split_days(inputs.ticks(spark, data_dir)))
    return validation.explode_issues(
        validation.with_issues(counters, rules), rules
    ).drop("n")


def _find_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.find_day_gaps(
        inputs.ticks(spark, data_dir), inputs.calendar(spark, data_dir)
    )


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each day's ticks, number them in timestamp order and count the occurrences of each."""
    deduped_ticks = cleaning.deduplicate_and_order_ticks(inputs.ticks(spark, data_dir))
    return deduped_ticks.select(
        "tick_id", *DAY_KEY, "position", *QUOTE_COLUMNS, "copies"
    )


def quarantine_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected ticks separately, and return the rejected ticks with all their rejection reasons."""
    rejected_ticks = quarantine(
        inputs.ticks(spark, data_dir),
        inputs.create_versioned_output(spark, "quarantine"),
    )
    return rejected_ticks.select("tick_id", *DAY_KEY, "reasons")


def tick_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's spread and assign it to a band based on the spread limits."""
    ticks_with_spread = cleaning.with_spread(inputs.ticks(spark, data_dir))
    return ticks_with_spread.select(
        "tick_id", "symbol", "timestamp_utc", "spread", "spread_pips", "band"
    )


def arrival_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily file's ticks arrived in timestamp order, and measure the delay of late ticks."""
    return cleaning.measure_daily_arrival_order(inputs.ticks(spark, data_dir))


def day_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full manifest of daily validation statuses, including missing days, without writing it."""
    return validation.manifest(_validate_days(spark, data_dir))


def manifest_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count and issue codes for each day that has a file."""
    return validation.manifest(_validate_days(spark, data_dir, fill_gaps=False)).select(
        *DAY_KEY, "rows", "warnings"
    )


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose recorded manifest entry no longer matches the stored ticks."""
    return find_stale_manifest_rows(
        _validate_days(spark, data_dir), inputs.read_manifest_history(spark, data_dir)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validation report for all thirteen issue codes, and return each issue with its count."""
    lake = Lake(inputs.output(spark, "report"))
    return publish_report(lake, _validate_days(spark, data_dir)).select(
        *DAY_KEY, "issue", "severity", "n"
    )


def completeness_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for empty trading days and unexpected missing hours."""
    validated_days = validation.assess_completeness(
        inputs.ticks(spark, data_dir), inputs.calendar(spark, data_dir)
    )
    return validation.explode_issues(
        validated_days, validation.COMPLETENESS_RULES
    ).drop("column_name", "n")


def timestamp_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for timestamps that are outside their day, null or excessively duplicated."""
    return _find_tick_issues(spark, data_dir, validation.TIMESTAMP_RULES).drop(
        "column_name"
    )


def quote_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for price, volume and spread issues, with bid and ask reported separately."""
    return _find_tick_issues(spark, data_dir, validation.QUOTE_RULES)


def missing_hours_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hours missing from the feed with hours missing from the store to identify the source of each gap."""
    return coverage.compare_missing_hours(
        inputs.read_download_payloads(spark, data_dir), inputs.ticks(spark, data_dir)
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each unexpected missing hour can be reloaded from a stored payload or must be downloaded."""
    return coverage.build_repair_plan(
        _find_day_gaps(spark, data_dir), inputs.read_downloads(spark, data_dir)
    )


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of unexpected missing hours for each symbol."""
    return coverage.find_outages(_find_day_gaps(spark, data_dir))


def feed_wide_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that are missing for at least half of the symbols."""
    return coverage.find_shared_outages(_find_day_gaps(spark, data_dir))


def thin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trading day's tick count with a trailing baseline, and flag days below half of it."""
    return coverage.compute_day_activity(
        inputs.ticks(spark, data_dir), inputs.holidays(spark, data_dir)
    )


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one minute in which a symbol's bid and ask did not change."""
    return anomalies.find_stale_quote_runs(
        inputs.read_ordered_ticks(spark, data_dir)
    ).select("first_tick_id", "symbol", "run_start", "run_end", "ticks", "bid", "ask")


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid ticks whose mid price is more than 50 pips from the median of the surrounding ticks."""
    return anomalies.detect_spikes(inputs.read_ordered_ticks(spark, data_dir))
