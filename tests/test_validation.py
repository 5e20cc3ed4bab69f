"""Tests for each validation rule's boundaries and exact message. Cases share one DataFrame, one symbol per case."""

from collections import defaultdict

import pytest

from tests.building import (
    INF,
    NAN,
    calendar,
    make_full_day_ticks,
    collect_rows,
    make_tick,
    ticks,
)
from tickledger.limits import QuoteLimits
from tickledger.operators import validation

NOON = "2024-01-02 12:00:00"
DAY_SPAN = "[2024-01-02 00:00:00+00:00, 2024-01-03 00:00:00+00:00)"
ALL_MISSING = ("missing_hours", f"24 hours missing: {list(range(24))}", "error")


def full_day_with(*extra_ticks: tuple) -> list[tuple]:
    return [*make_full_day_ticks("2024-01-02"), *extra_ticks]


def full_day_with_tied_timestamps(count: int) -> list[tuple]:
    return full_day_with(
        *(make_tick(NOON, volumes=(float(volume), 1.0)) for volume in range(count))
    )


CASES = {
    "clean": (full_day_with(), []),
    "one hour stays plural": (
        make_full_day_ticks("2022-09-08", [14]),
        [("missing_hours", "1 hours missing: [14]", "warn")],
    ),
    "six hours warn": (
        make_full_day_ticks("2024-01-04", range(6)),
        [("missing_hours", "6 hours missing: [0, 1, 2, 3, 4, 5]", "warn")],
    ),
    "seven hours are an error": (
        make_full_day_ticks("2024-01-04", range(7)),
        [("missing_hours", "7 hours missing: [0, 1, 2, 3, 4, 5, 6]", "error")],
    ),
    "Friday closes early": (make_full_day_ticks("2024-01-05", [21, 22, 23]), []),
    "Thursday does not": (
        make_full_day_ticks("2024-01-04", [21, 22, 23]),
        [("missing_hours", "3 hours missing: [21, 22, 23]", "warn")],
    ),
    "Friday's excuse is all or nothing": (
        make_full_day_ticks("2024-01-05", [20, 21, 22, 23]),
        [("missing_hours", "4 hours missing: [20, 21, 22, 23]", "warn")],
    ),
    "empty weekend and holiday": (
        make_full_day_ticks("2024-01-12") + make_full_day_ticks("2024-01-16"),
        [],
    ),
    "empty weekday": (
        full_day_with(*make_full_day_ticks("2024-01-04")),
        [
            (
                "empty_expected_day",
                "0 rows on expected-data day (weekend=False, holiday=False)",
                "error",
            ),
            ALL_MISSING,
        ],
    ),
    "empty Saturday outside the calendar": (
        make_full_day_ticks("2019-12-27") + make_full_day_ticks("2019-12-29"),
        [ALL_MISSING],
    ),
    "next midnight": (
        [
            *make_full_day_ticks("2024-01-02", [0]),
            make_tick("2024-01-03 00:00:00", date="2024-01-02"),
            make_tick("2024-01-02 01:00:00.120"),
        ],
        [
            ("missing_hours", "1 hours missing: [0]", "warn"),
            ("timestamps_outside_day", f"1 rows outside {DAY_SPAN}", "error"),
            (
                "ts_out_of_day",
                f"min=2024-01-02 01:00:00.120000+00:00, max=2024-01-03 00:00:00+00:00, expected {DAY_SPAN}",
                "error",
            ),
        ],
    ),
    "no timestamp": (
        full_day_with(make_tick(None, date="2024-01-02")),
        [("unsorted_timestamps", "timestamp_utc is not non-decreasing", "error")],
    ),
    "100 repeated timestamps": (full_day_with_tied_timestamps(101), []),
    "101 repeated timestamps": (
        full_day_with_tied_timestamps(102),
        [("high_dup_ts_count", "dup_ts_count=101", "warn")],
    ),
    "exact copies are no repeated timestamps": (
        full_day_with(*[make_tick(NOON)] * 150),
        [],
    ),
    "values at the limits": (
        full_day_with(make_tick(NOON, 0.5, 0.5, (0.0, 0.0)), make_tick(NOON, 2.5, 2.5)),
        [],
    ),
    "NaN is not above anything": (
        full_day_with(make_tick(NOON, NAN, 1.1)),
        [("bad_values", "1 NaN/inf in column 'bid'", "error")],
    ),
    "two infinities have no spread": (
        full_day_with(make_tick(NOON, INF, INF)),
        [
            ("bad_values", "1 NaN/inf in column 'ask'", "error"),
            ("price_out_of_bounds", "1 rows outside [0.5, 2.5]", "error"),
        ],
    ),
    "a high bid is only crossed": (
        full_day_with(make_tick(NOON, 3.0, 1.1)),
        [("bid_gt_ask", "1 rows where bid > ask", "error")],
    ),
    "minus infinity is bad and negative": (
        full_day_with(make_tick(NOON, volumes=(-INF, 1.0))),
        [
            ("bad_volume_values", "1 NaN/inf in 'bid_volume'", "error"),
            ("negative_volume", "1 rows with negative 'bid_volume'", "error"),
        ],
    ),
    "wide": (
        full_day_with(make_tick(NOON, 1.1, 1.106)),
        [("spread_elevated", "1 rows with spread > 0.005 (50 pips)", "warn")],
    ),
    "too wide hides wide": (
        full_day_with(make_tick(NOON, 1.1, 1.106), make_tick(NOON, 1.1, 1.125)),
        [("spread_too_large", "1 rows with spread > 0.02 (200 pips)", "error")],
    ),
}


@pytest.fixture(scope="module")
def assessed(spark):
    rows = [
        (name, *row[1:]) for name, (case_rows, _) in CASES.items() for row in case_rows
    ]
    return validation.assess_ticks(ticks(spark, rows), calendar(spark, "2024-01-15"))


@pytest.fixture(scope="module")
def reported(assessed):
    issues = defaultdict(list)
    for name, *issue in sorted(
        collect_rows(
            validation.report(assessed), "symbol", "issue", "detail", "severity"
        )
    ):
        issues[name].append(tuple(issue))
    return issues


@pytest.mark.parametrize("name", CASES)
def test_report_lists_expected_issues(reported, name):
    assert reported[name] == CASES[name][1]


def test_manifest_columns_are_formatted_as_text(assessed):
    [row] = collect_rows(
        validation.format_manifest_as_text(assessed).filter(
            "symbol = 'two infinities have no spread'"
        )
    )
    timestamps = "2024-01-02 00:30:00+00:00", "2024-01-02 23:30:00+00:00"
    issue_codes = '["bad_values", "bad_values", "price_out_of_bounds"]'
    assert row[2:] == (
        "25",
        *timestamps,
        "[]",
        "0",
        "0",
        "False",
        "False",
        "True",
        "error",
        issue_codes,
    )


def test_custom_limits_apply_to_rules_and_messages(spark):
    limits = QuoteLimits(min_price=1.2, elevated_spread=0.0005, max_missing_hours=0)
    ticks_df = ticks(
        spark, [*make_full_day_ticks("2024-01-02", [5]), make_tick(NOON, 1.3, 1.301)]
    )
    report_df = validation.report(
        validation.assess_ticks(ticks_df, calendar(spark), limits), limits
    )
    assert sorted(collect_rows(report_df, "detail", "severity")) == [
        ("1 hours missing: [5]", "error"),
        ("1 rows with spread > 0.0005 (5 pips)", "warn"),
        ("23 rows outside [1.2, 2.5]", "error"),
    ]
