"""Publish and read the calendar used for validation."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag

from tickledger.errors import IntegrityError
from tickledger.operators.calendar import (
    FIRST_DAY,
    LAST_DAY,
    validate_calendar,
    build_day_calendar,
)
from tickledger.schemas import CALENDAR_SCHEMA
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import read_parquet, write_csv, write_parquet


def publish_calendar(
    holidays: DataFrame,
    output: VersionedOutput,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
) -> DataFrame:
    """Build the calendar, write it as Parquet and CSV, and publish it if the stored copy passes validation."""
    with output.publish() as folder:
        write_parquet(
            build_day_calendar(holidays, start_date, end_date).orderBy("date"),
            folder / "parquet",
        )
        stored_calendar = read_parquet(folder / "parquet", CALENDAR_SCHEMA)
        validate_calendar(stored_calendar)
        _require_ascending(stored_calendar)
        write_csv(stored_calendar, folder / "csv", "date")
    return stored_calendar


def read_calendar(output: VersionedOutput) -> DataFrame:
    """Read the currently published calendar."""
    return read_parquet(output.current() / "parquet", CALENDAR_SCHEMA)


def _require_ascending(stored_calendar: DataFrame) -> None:
    row_positions = stored_calendar.select(
        "date", "_metadata.file_name", "_metadata.row_index"
    )
    previous_date = lag("date").over(
        Window.partitionBy("file_name").orderBy("row_index")
    )
    if (
        not row_positions.withColumn("previous", previous_date)
        .filter("date <= previous")
        .isEmpty()
    ):
        raise IntegrityError("The stored calendar is not in date order")
