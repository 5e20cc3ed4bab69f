"""Run history queries over manifests, validation reports and directory listings."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs import records
from tickledger.operators import history
from tickledger.plans import inputs
from tickledger.schemas import DAY_KEY, MANIFEST_VALUE_COLUMNS
from tickledger.sources.tables import require_non_empty


def upsert_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into one published manifest, keeping the latest entry per symbol and day."""
    merged = records.merge_manifest_runs(
        inputs.read_manifest_history(spark, data_dir), inputs.output(spark, "manifest")
    )
    return merged.select(*DAY_KEY, "run_id", *MANIFEST_VALUE_COLUMNS)


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into one published report, keeping the latest record of every issue ever reported."""
    merged = records.merge_report_runs(
        inputs.read_report_history(spark, data_dir), inputs.output(spark, "report")
    )
    return merged.select(*history.ISSUE_KEY, "run_id", "detail", "severity")


def replace_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the issues that are still open after each day's latest run."""
    output_dir = inputs.output(spark, "report")
    merged = records.merge_open_issues(
        inputs.read_report_history(spark, data_dir),
        inputs.read_manifest_history(spark, data_dir),
        output_dir,
    )
    return merged.select(
        *history.ISSUE_KEY, "run_id", "first_run_id", "detail", "severity"
    )


def export_audit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's manifest and report as CSV files for spreadsheets, and return their records."""
    export_output = inputs.create_versioned_output(spark, "export")
    return records.export_symbol_files(
        inputs.read_manifest_history(spark, data_dir),
        inputs.read_report_history(spark, data_dir),
        export_output,
    )


def parse_manifest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manifest row's string fields into typed values, replacing the two arrays with their lengths."""
    count_columns = {"missing_hours": "missing_count", "warnings": "warning_count"}
    parsed_manifest = history.parse_manifest_fields(
        inputs.read_manifest_history(spark, data_dir)
    )
    return parsed_manifest.select(
        "entry_id",
        *DAY_KEY,
        *(count_columns.get(column, column) for column in MANIFEST_VALUE_COLUMNS)
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current manifest per symbol and overall."""
    return history.summarize_status(
        inputs.read_manifest_history(spark, data_dir),
        inputs.read_report_history(spark, data_dir),
    )


def days_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repair candidates: days whose current status is not `ok`."""
    return history.find_non_ok_days(inputs.read_manifest_history(spark, data_dir))


def manifest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's current status, adding rows for days that no run covered."""
    return history.get_all_day_statuses(inputs.read_manifest_history(spark, data_dir))


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a day's status improved, worsened or stayed the same on each rerun."""
    return history.diff_reruns(inputs.read_manifest_history(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the share of `ok` trading days by symbol, year and month, to help select periods for research."""
    return history.summarize_quality_by_period(
        inputs.read_manifest_history(spark, data_dir), inputs.holidays(spark, data_dir)
    )


def list_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily files in the directory listing, flagging those that would extend the archives."""
    listing = inputs.read_folder_listing(spark, data_dir)
    require_non_empty(
        history.parse_daily_file_entries(listing), "daily files in the listing"
    )
    return history.with_extension_flag(
        history.get_latest_daily_files(listing), inputs.SPLICE.extension_from
    )


def manifest_for_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's daily files with the manifest, returning the expected merged row count and mismatches."""
    return history.compare_with_files(
        inputs.read_manifest_history(spark, data_dir),
        inputs.read_folder_listing(spark, data_dir),
    )
