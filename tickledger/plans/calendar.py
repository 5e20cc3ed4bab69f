"""Calendar and holiday queries."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.jobs.calendar import publish_calendar
from tickledger.operators.calendar import generate_future_holidays, summarize_calendar
from tickledger.plans import inputs


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar for 2020 to 2026 with the weekend and holiday flags that validation needs."""
    return publish_calendar(
        inputs.holidays(spark, data_dir),
        inputs.create_versioned_output(spark, "calendar"),
    )


def holiday_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calendar's actual and observed holidays with their day of the week."""
    return (
        inputs.calendar(spark, data_dir)
        .filter("is_us_holiday")
        .select("date", "day_name", "us_holiday_name")
    )


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar days by type, per year and overall."""
    return summarize_calendar(inputs.calendar(spark, data_dir))


def extend_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten more years of federal holidays, so closures beyond the stored list are not flagged as gaps."""
    return generate_future_holidays(inputs.holidays(spark, data_dir))
