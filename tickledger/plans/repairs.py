"""Backfills, imports and repairs for the issues found by the audits."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs import repairs
from tickledger.plans import inputs
from tickledger.schemas import QUOTE_COLUMNS
from tickledger.sources.day_store import DailyTickStore


def backfill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hours from the archives, and return the recovered ticks."""
    ticks = inputs.ticks(spark, data_dir)
    archive = inputs.archive(spark, data_dir)
    return repairs.backfill(
        ticks, archive, DailyTickStore(inputs.output(spark, "days"))
    )


def reload_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload missing hours from previously downloaded payloads, and return the reloaded hours."""
    ticks = inputs.ticks(spark, data_dir)
    downloads = inputs.read_downloads(spark, data_dir)
    return repairs.reload_hours(
        ticks,
        downloads,
        inputs.calendar(spark, data_dir),
        DailyTickStore(inputs.output(spark, "days")),
    )


def import_legacy_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import external tick exports into the daily tick store, and return daily row counts for reconciliation."""
    external_ticks = inputs.read_external_ticks(spark, data_dir)
    store = DailyTickStore(inputs.output(spark, "days"))
    return repairs.import_external_ticks(
        external_ticks,
        "legacy_row_id",
        store,
        inputs.create_versioned_output(spark, "rejects"),
    )


def repair_swapped_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped bid and ask volumes on the affected days, publish the archives and return their ticks."""
    archive = inputs.archive(spark, data_dir)
    ticks = inputs.ticks(spark, data_dir)
    repaired = repairs.unswap_volumes(
        archive, ticks, inputs.create_archive_store(spark)
    )
    return repaired.selectExpr(
        "symbol", "archive_row_id AS position", "was_swapped", *QUOTE_COLUMNS
    )
