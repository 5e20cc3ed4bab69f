"""Build the day calendar, US federal holidays and date spines."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    make_date,
    next_day,
    quarter,
    sequence,
    struct,
    when,
    year,
)

from tickledger.errors import IntegrityError

FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2026, 12, 31)
FRIDAY = 4

# Dates that any valid holiday list must include; two of them are observed holidays.
KNOWN_HOLIDAYS = ("2020-01-01", "2021-07-05", "2023-01-02", "2024-12-25", "2025-11-27")

# US federal holidays on a fixed date: name, month, day, first year.
FIXED_HOLIDAYS = (
    ("New Year's Day", 1, 1, 1),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, 1),
    ("Veterans Day", 11, 11, 1),
    ("Christmas Day", 12, 25, 1),
)
# US federal holidays on a fixed weekday: name, month, earliest possible day, weekday.
FLOATING_HOLIDAYS = (
    ("Martin Luther King Jr. Day", 1, 15, "Monday"),
    ("Washington's Birthday", 2, 15, "Monday"),
    ("Memorial Day", 5, 25, "Monday"),
    ("Labor Day", 9, 1, "Monday"),
    ("Columbus Day", 10, 8, "Monday"),
    ("Thanksgiving", 11, 22, "Thursday"),
)


def is_weekend(date: Column | str = "date") -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) > FRIDAY


def build_day_calendar(
    holidays: DataFrame, start_date: dt.date = FIRST_DAY, end_date: dt.date = LAST_DAY
) -> DataFrame:
    """Build one row per date from `start_date` to `end_date`. Data is expected on every weekday, including holidays."""
    offsets = holidays.sparkSession.range(
        max((end_date - start_date).days + 1, 0), numPartitions=1
    )
    dates = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )
    # At most one row per day of the range, so it is safe to broadcast.
    holiday_names = (
        holidays.filter(col("date").between(start_date, end_date))
        .groupBy("date")
        .agg(F.min("holiday_name"))
    )
    return dates.join(
        broadcast(holiday_names.toDF("date", "name")), "date", "left"
    ).select(
        "date",
        year("date").alias("year"),
        F.month("date").alias("month"),
        quarter("date").alias("quarter"),
        F.weekday("date").alias("day_of_week"),
        date_format("date", "EEEE").alias("day_name"),
        is_weekend().alias("is_weekend"),
        isnotnull("name").alias("is_us_holiday"),
        coalesce("name", lit("")).alias("us_holiday_name"),
        (~is_weekend()).alias("is_expected_data"),
    )


def validate_calendar(
    calendar: DataFrame, known_holidays: Sequence[str] = KNOWN_HOLIDAYS
) -> None:
    """Raise unless dates are unique and contiguous, weekends are days 5 and 6, and known holidays are flagged."""
    is_known_holiday = col("date").cast("string").isin(list(known_holidays))
    is_weekend_day = col("day_of_week").isin(5, 6) & (
        col("day_of_week") == F.weekday("date")
    )
    checks = {
        "it has no days": count("*") == 0,
        "a date is repeated or null": count_distinct("date") < count("*"),
        "a date is skipped": count_distinct("date")
        <= datediff(F.max("date"), F.min("date")),
        "a weekend flag is wrong": bool_or(~equal_null("is_weekend", is_weekend_day)),
        "a known holiday is not flagged": bool_or(
            is_known_holiday & ~col("is_us_holiday")
        ),
    }
    failures = [
        message
        for message, failed in zip(checks, calendar.agg(*checks.values()).first())
        if failed
    ]
    if failures:
        raise IntegrityError(f"The calendar is unsound: {'; '.join(failures)}")


def with_calendar(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each date's weekday and flags; they are null outside the calendar.

    A calendar has one row per date, 36,525 for a century, so it is broadcast.
    """
    flags = calendar.select(
        "date", "day_of_week", "is_weekend", "is_us_holiday", "is_expected_data"
    )
    return days.join(broadcast(flags), "date", "left")


def with_trading_flag(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_trading_day`, which is true for weekdays in any year that are not in `holidays`."""
    # One row per distinct date, so it is safe to broadcast.
    holiday_dates = broadcast(
        holidays.select("date", lit(True).alias("_closed")).distinct()
    )
    is_trading_day = ~is_weekend() & isnull("_closed")
    return (
        days.join(holiday_dates, "date", "left")
        .withColumn("is_trading_day", is_trading_day)
        .drop("_closed")
    )


def summarize_calendar(calendar: DataFrame) -> DataFrame:
    """Count the days of each type per year, with a grand total row whose year is null."""
    return calendar.rollup("year").agg(
        count("*").alias("days"),
        count_if("is_weekend").alias("weekend_days"),
        count_if("is_us_holiday").alias("holiday_days"),
        count_if("is_expected_data").alias("expected_days"),
        *date_range_aggs(),
    )


def generate_federal_holidays(year_ranges: DataFrame) -> DataFrame:
    """Generate the actual and observed US federal holidays from each row's `first_year` to its `last_year`."""

    def build_holiday_struct(date: Column, kind: str, name: str) -> Column:
        return struct(
            date.alias("date"), lit(kind).alias("kind"), lit(name).alias("holiday_name")
        )

    holidays = []
    for name, month, day, first_year in FIXED_HOLIDAYS:
        actual_date = when(
            col("year") >= first_year, make_date("year", lit(month), lit(day))
        )
        observed_offset = when(F.weekday(actual_date) == 5, -1).when(
            F.weekday(actual_date) == 6, 1
        )
        holidays.append(build_holiday_struct(actual_date, "fixed", name))
        holidays.append(
            build_holiday_struct(
                date_add(actual_date, observed_offset), "observed", f"{name} (Observed)"
            )
        )
    for name, month, earliest_day, weekday in FLOATING_HOLIDAYS:
        day_before_earliest = date_sub(
            make_date("year", lit(month), lit(earliest_day)), 1
        )
        holidays.append(
            build_holiday_struct(
                next_day(day_before_earliest, weekday), "floating", name
            )
        )

    # Include one extra year, because its New Year's Day may be observed on the preceding December 31.
    years = year_ranges.withColumn(
        "year", explode(sequence("first_year", col("last_year") + 1))
    )
    return (
        years.select("first_year", "last_year", inline(array(*holidays)))
        .filter(year("date").between(col("first_year"), col("last_year")))
        .select("date", "kind", "holiday_name")
    )


def generate_future_holidays(holidays: DataFrame, num_years: int = 10) -> DataFrame:
    """Generate federal holidays for the `num_years` years after the latest year in `holidays`."""
    max_year = year(F.max("date"))
    return generate_federal_holidays(
        holidays.agg(
            (max_year + 1).alias("first_year"),
            (max_year + num_years).alias("last_year"),
        )
    )


def date_range_aggs() -> list[Column]:
    """Return aggregates for `first_date` and `last_date`."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def explode_requested_days(requests: DataFrame) -> DataFrame:
    """Explode inclusive date ranges into distinct (symbol, date) rows. Reversed and open-ended ranges are skipped."""
    ranges = (
        requests.filter("start_date <= end_date")
        .select("symbol", "start_date", "end_date")
        .distinct()
    )
    return ranges.select(
        "symbol", explode(sequence("start_date", "end_date")).alias("date")
    ).distinct()


def fill_missing_days(days: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing date between a symbol's first and last date.

    `days` has one row per symbol and date, so each window partition holds at most 366 rows per year.
    """
    next_date = lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    value_cols = [name for name in days.columns if name not in ("symbol", "date")]
    return (
        days.withColumn("_until", coalesce(date_sub(next_date, 1), "date"))
        .withColumn("_day", explode(sequence("date", "_until")))
        .withColumn("_row", when(expr("_day = date"), struct(*value_cols)))
        .selectExpr("symbol", "_day AS date", "_row.*")
    )
