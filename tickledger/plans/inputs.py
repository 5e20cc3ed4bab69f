"""Input readers, output locations and date constants shared by the predefined queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators.archives import Splice
from tickledger.operators.bars import build_second_bars_from_raw
from tickledger.operators.calendar import build_day_calendar, explode_requested_days
from tickledger.operators.cleaning import get_valid_sequence, get_valid_ticks
from tickledger.operators.decoding import for_all_cores
from tickledger.operators.slices import SlicedFrame
from tickledger.sources.archive_store import ArchiveStore
from tickledger.sources.folders import Folder
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import read_table
from tickledger.workspace import make_unique_path

# The day missing from the older archives, and the first day after their date range ends.
SPLICE = Splice(
    gap_day=dt.date(2025, 10, 30),
    cutoff=dt.datetime(2025, 10, 31, tzinfo=dt.UTC),
    extension_from=dt.date(2025, 11, 5),
)
# Train/test split: models are trained on earlier days and evaluated from this date onward.
TEST_FROM = dt.date(2025, 11, 10)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily ticks."""
    return read_table(spark, data_dir, "daily_ticks")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined archives."""
    return read_table(spark, data_dir, "archive_ticks")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all completed downloads."""
    return read_table(spark, data_dir, "hour_blobs")


def read_external_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticks exported by other tools."""
    return read_table(spark, data_dir, "legacy_ticks")


def read_manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest rows from all runs."""
    return read_table(spark, data_dir, "manifest_history")


def read_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report rows from all runs."""
    return read_table(spark, data_dir, "report_history")


def read_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the long-term storage folder."""
    return read_table(spark, data_dir, "stored_files")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday list."""
    return read_table(spark, data_dir, "holiday_dates")


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily calendar from the stored holiday list."""
    return build_day_calendar(holidays(spark, data_dir))


def read_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingest requests and explode them into symbol and date pairs."""
    return explode_requested_days(read_table(spark, data_dir, "ingest_requests"))


def read_download_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloads, partitioned for parallel decompression."""
    return for_all_cores(read_downloads(spark, data_dir))


def read_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid daily ticks."""
    return get_valid_ticks(ticks(spark, data_dir))


def read_ordered_ticks(spark: SparkSession, data_dir: str) -> SlicedFrame:
    """Read the valid daily ticks in timestamp order."""
    return get_valid_sequence(ticks(spark, data_dir))


def seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-second bars from the raw daily ticks."""
    return build_second_bars_from_raw(ticks(spark, data_dir))


def output(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder for a query's output."""
    return Folder(spark, make_unique_path(spark, label))


def create_archive_store(spark: SparkSession) -> ArchiveStore:
    """Create an archive store in a new output folder."""
    return ArchiveStore(output(spark, "archives"))


def create_versioned_output(spark: SparkSession, label: str) -> VersionedOutput:
    """Create a versioned output in a new folder. Each version is published as a full snapshot."""
    return VersionedOutput(output(spark, label))
