"""Column expressions for building and parsing feed paths, daily file names and archive names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    day,
    format_string,
    month,
    regexp_extract,
    year,
)

from tickledger.functions.parsing import DATE_PATTERN
from tickledger.functions.text import fill_template

# Naming conventions used by the feed and existing tick folders. Months in feed paths are zero-based.
FEED_PATH = "%s/%04d/%02d/%02d/%02dh_ticks.bi5"
DAILY_NAME = "{symbol}_{date}_ticks_utc.parquet"
ARCHIVE_NAME = "{symbol}_ticks_utc_combined_{first}_{last}.parquet"
DAILY_PATTERN = rf"\A([A-Z]{{6}})_({DATE_PATTERN})_ticks_utc\.parquet\z"


def feed_path() -> Column:
    """Build the file path for the row's symbol, date and hour, relative to the feed's base URL."""
    return format_string(
        FEED_PATH, "symbol", year("date"), month("date") - 1, day("date"), "hour"
    )


def daily_file_name() -> Column:
    """Build the daily file name for the row's symbol and date, or null if the date is null."""
    return fill_template(DAILY_NAME, symbol=col("symbol"), date=col("date"))


def archive_name() -> Column:
    """Build the archive name from the row's `symbol`, `first_date` and `last_date`."""
    first, last = (
        date_format(col_name, "yyyyMMdd") for col_name in ("first_date", "last_date")
    )
    return fill_template(ARCHIVE_NAME, symbol=col("symbol"), first=first, last=last)


def parse_daily_file_name(file_name: Column | str) -> dict[str, Column]:
    """Extract `symbol` and `date` from a daily file name. The date is null for a malformed name or invalid date."""
    return {
        "symbol": regexp_extract(file_name, DAILY_PATTERN, 1),
        "date": regexp_extract(file_name, DAILY_PATTERN, 2).try_cast("date"),
    }
