"""Tests for calendar validation, publishing and holiday rules."""

import csv

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql.functions import col, lit

from tests.building import calendar, day, create_df, collect_rows
from tickledger.errors import IntegrityError
from tickledger.jobs.calendar import publish_calendar, read_calendar
from tickledger.operators.calendar import (
    KNOWN_HOLIDAYS,
    validate_calendar,
    generate_federal_holidays,
)
from tickledger.plans.calendar import extend_holidays
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import read_table


def test_generated_holidays_match_stored_holidays(spark, sample_dir):
    generated_df = generate_federal_holidays(
        create_df(spark, [(2020, 2026)], "first_year int, last_year int")
    )
    assert sorted(collect_rows(generated_df, "date")) == sorted(
        collect_rows(read_table(spark, sample_dir, "holiday_dates"), "date")
    )


def test_extended_weekday_holidays_match_pandas(spark, sample_dir):
    holidays = {
        date: (kind, name)
        for date, kind, name in collect_rows(extend_holidays(spark, sample_dir))
    }
    expected = USFederalHolidayCalendar().holidays("2027-01-01", "2036-12-31")
    assert sorted(date for date in holidays if date.weekday() < 5) == list(
        expected.date
    )
    assert holidays[day("2027-12-31")] == ("observed", "New Year's Day (Observed)")
    assert holidays[day("2028-01-01")] == ("fixed", "New Year's Day")
    assert holidays[day("2027-05-31")] == ("floating", "Memorial Day")
    assert sum(kind != "observed" for kind, _ in holidays.values()) == 110


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.union(df.where("date = '2024-02-29'")), "repeated"),
        (lambda df: df.where("date <> '2024-02-29'"), "skipped"),
        (lambda df: df.withColumn("is_weekend", col("day_of_week") >= 4), "weekend"),
        (lambda df: df.withColumn("is_us_holiday", lit(False)), "holiday"),
    ],
)
def test_rejects_invalid_calendar(spark, spoil, complaint):
    with pytest.raises(IntegrityError, match=complaint):
        validate_calendar(spoil(calendar(spark, *KNOWN_HOLIDAYS)))


def test_failed_validation_preserves_published_calendar(
    spark, sample_dir, folder, tmp_path
):
    holidays_df = read_table(spark, sample_dir, "holiday_dates")
    output = VersionedOutput(folder)
    publish_calendar(holidays_df, output)
    with pytest.raises(IntegrityError):
        publish_calendar(holidays_df.where("date <> '2021-07-05'"), output)

    assert read_calendar(output).where("is_us_holiday").count() == 86
    files = sorted(tmp_path.glob("v000001/csv/*.csv"))
    dates = [
        row["date"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert dates == sorted(dates) and (len(dates), dates[0]) == (2557, "2020-01-01")
