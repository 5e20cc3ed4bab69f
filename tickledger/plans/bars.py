"""Queries that resample ticks to bars and fixed-interval time series."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs import stages
from tickledger.operators import bars, resampling
from tickledger.plans import inputs
from tickledger.sources.folders import Folder
from tickledger.sources.tables import table_path


def ticks_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-second bars used for event detection and forecasting."""
    table = stages.second_bars_table(inputs.output(spark, "seconds"))
    stages.write_second_bars(inputs.ticks(spark, data_dir), table)
    return table.read().drop("date")


def run_tick_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ticks to per-second bars to events, and return each stage's counts by symbol and day."""
    ticks_folder = Folder(spark, table_path(data_dir, "daily_ticks"))
    root = inputs.output(spark, "stages")
    return stages.run_stages(
        ticks_folder, root / "seconds", root / "events", dry_run=False
    ).account


def refresh_tick_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars and events, overwrite the days covered by the downloads, and return the changed events."""
    root = inputs.output(spark, "stages")
    bars_table = stages.second_bars_table(root / "seconds")
    events_table = stages.events_table(root / "events")
    stages.write_second_bars(inputs.ticks(spark, data_dir), bars_table)
    stages.write_events(bars_table.read(), events_table)
    return stages.refresh_stages(
        inputs.read_download_payloads(spark, data_dir), bars_table, events_table
    )


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one-minute, five-minute, hourly and daily bars."""
    return stages.publish_bars(
        inputs.ticks(spark, data_dir), inputs.create_versioned_output(spark, "bars")
    )


def trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars that close at 17:00 New York time, accounting for daylight saving time."""
    return bars.build_market_day_bars(inputs.read_valid_ticks(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per 200 million of quoted volume, so that high-volume periods produce more bars."""
    return bars.build_volume_bars(inputs.read_ordered_ticks(spark, data_dir))


def filled_second_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one quote per second, forward-filling for up to ten seconds."""
    return resampling.forward_fill_seconds(inputs.seconds(spark, data_dir))


def asof_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote and its age as of each 15-minute boundary."""
    return resampling.sample_asof_quotes(inputs.read_valid_ticks(spark, data_dir))


def time_weighted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price and spread, weighting each quote by its duration."""
    return resampling.compute_hourly_time_weighted_averages(
        inputs.read_valid_ticks(spark, data_dir)
    )
