"""DuckDB SQL reference implementations of the calendar queries."""

from tickledger.plans.inputs_sql import CALENDAR_CTE

BUILD_CALENDAR = f"WITH {CALENDAR_CTE} SELECT * FROM calendar"

HOLIDAY_LIST = """
SELECT date, dayname(date) AS day_name, holiday_name AS us_holiday_name
FROM holiday_dates WHERE year(date) BETWEEN 2020 AND 2026
"""

CALENDAR_SUMMARY = f"""
WITH {CALENDAR_CTE}
SELECT year, count(*) AS days, count(*) FILTER (is_weekend) AS weekend_days,
       count(*) FILTER (is_us_holiday) AS holiday_days, count(*) FILTER (is_expected_data) AS expected_days,
       min(date) AS first_date, max(date) AS last_date
FROM calendar GROUP BY ROLLUP (year)
"""
