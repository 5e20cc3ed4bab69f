"""Queries that build and inspect the combined archives, and reconcile them with the daily files."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs import archives as jobs
from tickledger.operators import archives, reconciliation
from tickledger.plans import inputs
from tickledger.schemas import QUOTE_COLUMNS
from tickledger.sources.day_store import DailyTickStore
from tickledger.sources.lake import Lake


def rebuild_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archives, manifest and report from the daily files, and return the manifest."""
    lake = Lake(inputs.output(spark, "rebuild"))
    return jobs.rebuild(
        inputs.ticks(spark, data_dir), inputs.calendar(spark, data_dir), lake
    ).manifest.drop("warnings")


def audit_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive row counts with the cleaned daily files, and refresh the metadata of symbols that match."""
    ticks = inputs.ticks(spark, data_dir)
    archive = inputs.archive(spark, data_dir)
    return jobs.audit(
        ticks,
        archive,
        inputs.calendar(spark, data_dir),
        Lake(inputs.output(spark, "audit")),
    )


def compact_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each symbol's daily files into one archive without cleaning them, and return a summary."""
    return jobs.compact(
        inputs.ticks(spark, data_dir), inputs.create_archive_store(spark)
    )


def split_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archives into daily files, and return row counts that cover every input row."""
    store = DailyTickStore(inputs.output(spark, "days"))
    return jobs.split(
        inputs.archive(spark, data_dir),
        store,
        inputs.create_versioned_output(spark, "untimed"),
    )


def splice_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing day in each archive, append the newer days, and return the ticks as stored."""
    store = inputs.create_archive_store(spark)
    spliced = jobs.splice(
        inputs.archive(spark, data_dir),
        inputs.ticks(spark, data_dir),
        inputs.SPLICE,
        store,
    )
    return spliced.ticks.selectExpr(
        "symbol", "archive_row_id AS position", "piece", *QUOTE_COLUMNS
    )


def merge_archive_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files into the archives, replacing whole days so that no day is duplicated."""
    store = inputs.create_archive_store(spark)
    null_timestamp_output = inputs.create_versioned_output(spark, "untimed")
    return jobs.merge_days(
        inputs.archive(spark, data_dir),
        inputs.ticks(spark, data_dir),
        store,
        null_timestamp_output,
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each archive's contents and check whether it is sorted by timestamp."""
    return archives.summarize_archive(inputs.archive(spark, data_dir))


def head_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve rows of each archive."""
    return archives.head(inputs.archive(spark, data_dir))


def tail_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last twelve rows of each archive."""
    return archives.tail(inputs.archive(spark, data_dir))


def sample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twelve rows from each archive."""
    sampled = archives.sample(inputs.archive(spark, data_dir))
    return sampled.selectExpr(
        "symbol", "position AS draw_no", "archive_row_id", *QUOTE_COLUMNS
    )


def splice_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming days and ticks that are already archived and that a splice would duplicate."""
    return reconciliation.compute_splice_overlap(
        inputs.archive(spark, data_dir), inputs.ticks(spark, data_dir), inputs.SPLICE
    )


def reconcile_archive_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile individual quotes between the archive and the daily files for each day present in both."""
    return reconciliation.compare_quotes(
        inputs.archive(spark, data_dir), inputs.ticks(spark, data_dir)
    )


def volume_swap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archive days whose bid and ask volumes are swapped relative to the daily files."""
    return reconciliation.detect_swapped_volumes(
        inputs.archive(spark, data_dir), inputs.ticks(spark, data_dir)
    )


def audit_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archive day's row count with the manifest, for use when the daily files are unavailable."""
    manifests = inputs.read_manifest_history(spark, data_dir)
    return reconciliation.compare_with_manifest(
        inputs.archive(spark, data_dir), manifests
    )
