"""Hand-calculated test cases for results that are otherwise only checked against SQL."""

import math

import numpy as np
import pytest

from tests.building import (
    OTHER,
    SYMBOL,
    archive,
    at,
    calendar,
    day,
    create_df,
    make_full_day_ticks,
    with_row_ids,
    collect_rows,
    make_tick,
    ticks,
)
from tests.comparing import assert_tables_equal
from tickledger.jobs.repairs import unswap_volumes
from tickledger.models.next_move import compute_second_moves, walk_forward
from tickledger.operators import (
    archives,
    bars,
    coverage,
    history,
    liquidity,
    reconciliation,
)
from tickledger.operators.cleaning import get_valid_sequence
from tickledger.operators.events import measure_jump_follow_through
from tickledger.operators.resampling import forward_fill_seconds
from tickledger.operators.validation import assess_ticks
from tickledger.operators.volatility import compute_daily_volatility


def create_price_ticks_df(spark, quotes: dict[str, float]):
    """Create a DataFrame of zero-spread ticks from a timestamp-to-price mapping."""
    return ticks(
        spark, [make_tick(time, price, price) for time, price in quotes.items()]
    )


def create_manifest_df(spark, *entries: tuple):
    """Create a manifest DataFrame with no missing hours from (run, date, count, status) tuples."""
    default_fields = (None, None, "[]", *[None] * 5)
    rows = [
        (run, SYMBOL, day(date), count, *default_fields, status, None)
        for run, date, count, status in entries
    ]
    return create_df(spark, with_row_ids(rows), "manifest_history")


@pytest.fixture
def runs(spark):
    """Manifest history with a repaired day (runs loaded out of order), a regressed day, two missing days and a Saturday."""
    repaired = (2, "2024-01-30", "30.0", "ok"), (1, "2024-01-30", "10", "error")
    worsened = (1, "2024-01-31", "7", "ok"), (3, "2024-01-31", "n/a", "warn")
    return create_manifest_df(spark, *repaired, *worsened, (3, "2024-02-03", "2", "ok"))


def test_trading_day_closes_one_hour_later_after_dst_ends(spark):
    quotes = {
        "2025-10-31 20:59:59": 1.1,
        "2025-10-31 21:00:00": 1.2,
        "2025-11-02 22:00:00": 1.3,
    }
    quotes |= {
        "2025-11-03 21:00:00": 1.7,
        "2025-11-03 21:59:59": 1.5,
        "2025-11-03 22:00:00": 1.4,
    }
    assert_tables_equal(
        bars.build_market_day_bars(create_price_ticks_df(spark, quotes)).drop("symbol"),
        [
            (day("2025-10-31"), 1, 1.1, 1.1, 1.1, 1.1, None),
            (day("2025-11-01"), 1, 1.2, 1.2, 1.2, 1.2, 0.1),
            (day("2025-11-03"), 3, 1.3, 1.7, 1.3, 1.5, 0.3),
            (day("2025-11-04"), 1, 1.4, 1.4, 1.4, 1.4, -0.1),
        ],
    )


def test_sessions_split_on_exact_thirty_second_gap_but_not_at_midnight(spark):
    quotes = {
        "2024-01-02 23:59:50": 1.2,
        "2024-01-03 00:00:19.999": 1.1,
        "2024-01-03 00:00:49.999": 1.4,
    }
    first_ts, second_ts, third_ts = map(at, quotes)
    sessions_df = liquidity.sessionize_ticks(create_price_ticks_df(spark, quotes))
    assert_tables_equal(
        sessions_df.drop("symbol"),
        [(first_ts, second_ts, 2, -0.1, 0.1), (third_ts, third_ts, 1, 0, 0)],
    )


def test_walk_forward_weights_match_ridge_solution(spark):
    rng = np.random.default_rng(1)
    rows = []
    examples = []
    for date in ("2024-01-02", "2024-01-03"):
        points, volumes = 110_000 + rng.integers(-9, 10, 40), rng.integers(
            1, 9, (40, 2)
        ).astype(float)
        rows += [
            make_tick(
                f"{date} 10:00:{n:02d}",
                points[n] / 1e5,
                points[n] / 1e5,
                tuple(volumes[n]),
            )
            for n in range(40)
        ]
        moves = 2 * np.diff(points)
        imbalance = (volumes[:, 0] - volumes[:, 1]) / volumes.sum(axis=1)
        examples.append((np.column_stack([moves[:-1], imbalance[1:-1]]), moves[1:]))
    (train_features, train_targets), (test_features, test_targets) = examples
    weights = np.linalg.lstsq(
        np.vstack([train_features, np.eye(2)]), np.r_[train_targets, 0, 0]
    )[0]
    rmse_values = (
        np.sqrt(np.mean((test_targets - prediction) ** 2))
        for prediction in (test_features @ weights, 0)
    )
    fitted_df = walk_forward(compute_second_moves(ticks(spark, rows)))
    assert_tables_equal(
        fitted_df, [(SYMBOL, day("2024-01-03"), 38, 38, *weights, *rmse_values)]
    )


def test_coarser_bars_weight_spreads_by_tick_count(spark):
    quotes = [
        ("10:00:01", 1.0, 1.2),
        ("10:00:59", 1.3, 1.3),
        ("10:04:59", 0.95, 1.05),
        ("10:05:00", 1.2, 1.2),
    ]
    bars_df = bars.build_multi_resolution_bars(
        ticks(
            spark,
            [make_tick(f"2024-01-02 {time}", *bid_ask) for time, *bid_ask in quotes],
        ),
        [60, 300],
    )
    assert_tables_equal(
        bars_df.filter("width_seconds = 300").drop("symbol", "width_seconds"),
        [
            (at("2024-01-02 10:00"), 3, 1.1, 1.3, 1.0, 1.0, 0.1, 9),
            (at("2024-01-02 10:05"), 1, *[1.2] * 4, 0, 3),
        ],
    )


def test_volume_overflow_error_identifies_tick(spark):
    sequence_df = get_valid_sequence(
        ticks(spark, [make_tick("2024-01-02 10:00:00", volumes=(1e30, 1.0))])
    )
    with pytest.raises(Exception, match=f"Tick 1 of {SYMBOL} has a volume too large"):
        bars.build_volume_bars(sequence_df).collect()


def test_forward_fill_is_limited_to_ten_seconds_and_stops_at_last_quote(spark):
    filled_df = forward_fill_seconds(
        bars.second_bars(
            create_price_ticks_df(
                spark, {"2024-01-02 23:59:55.900": 1.1, "2024-01-03 00:00:07": 1.2}
            )
        )
    )
    assert_tables_equal(
        filled_df.select("bid", "age_seconds", "ticks"),
        [*((1.1, n, int(n == 0)) for n in range(11)), (1.2, 0, 1)],
    )


def test_jump_follow_through_reports_continuation_then_reversal(spark):
    quotes = {
        "10:00:00": 1.1,
        "10:01:00": 1.099,
        "10:01:10": 1.0988,
        "10:01:30": 1.0991,
        "10:02:31": 1.2,
    }
    follow_through_df = measure_jump_follow_through(
        bars.second_bars(
            create_price_ticks_df(
                spark, {f"2024-01-02 {t}": p for t, p in quotes.items()}
            )
        )
    )
    assert_tables_equal(
        follow_through_df.drop("symbol"),
        [("down", 10, 1, 0.0002, 1, 0), ("down", 60, 1, -0.0001, 0, 1)],
    )


def test_day_is_flagged_thin_below_half_of_trailing_trading_day_median(spark):
    tick_counts = {2: 10, 3: 20, 4: 12, 5: 6, 6: 1, 8: 1, 9: 5}
    rows = [
        row
        for date, count in tick_counts.items()
        for row in make_full_day_ticks(f"2024-01-0{date}")[:count]
    ]
    activity_df = coverage.compute_day_activity(
        ticks(spark, rows),
        create_df(spark, [(day("2024-01-08"), "Closed")], "holiday_dates"),
    )
    expected = [
        (10, None, False),
        (20, None, False),
        (12, None, False),
        (6, 12, False),
        (5, 11, True),
    ]
    assert_tables_equal(activity_df.select("rows", "baseline", "is_thin"), expected)


def test_outage_spans_midnight_but_not_weekend(spark):
    rows = (
        make_full_day_ticks("2024-01-04", [22, 23])
        + make_full_day_ticks("2024-01-05", [0, 23])
        + make_full_day_ticks("2024-01-08", [0])
    )
    outages_df = coverage.find_outages(
        coverage.find_day_gaps(ticks(spark, rows), calendar(spark))
    ).select("span_start", "hours")
    assert_tables_equal(
        outages_df,
        [
            (at("2024-01-04 22:00"), 3),
            (at("2024-01-05 23:00"), 1),
            (at("2024-01-08 00:00"), 1),
        ],
    )


def test_reconciles_archive_and_daily_files_per_quote(spark):
    shared_tick, archive_only_tick, daily_only_tick = (
        make_tick(f"2024-01-03 {hour}:00:00") for hour in (10, 11, 12)
    )
    archive_df = archive(
        spark, [shared_tick, shared_tick, shared_tick, archive_only_tick]
    )
    daily_df = ticks(
        spark,
        [shared_tick, shared_tick, daily_only_tick, make_tick("2024-01-09 10:00:00")],
    )
    assert_tables_equal(
        reconciliation.compare_quotes(archive_df, daily_df),
        [(SYMBOL, day("2024-01-03"), 1, 1, 1, archive_only_tick[2])],
    )
    overlap_df = reconciliation.compute_splice_overlap(
        archive_df,
        daily_df,
        archives.Splice(archive_only_tick[1], at("2024-01-04"), day("2024-01-08")),
    )
    assert_tables_equal(
        overlap_df.drop("symbol", "date"),
        [("gap", 3, 4, 2, True), ("extension", 1, 0, 0, False)],
    )


def test_delivery_delay_is_measured_from_hour_end_to_first_payload(spark):
    arrivals = [(1, "02:00:10", None), (1, "02:00:30", b"x"), (1, "09:00:00", b"x")]
    arrivals += [(2, "04:00:01", b"x"), (3, "05:00:00", b"")]
    rows = [
        (SYMBOL, day("2024-01-02"), hour, at(f"2024-01-02 {time}"), payload, None)
        for hour, time, payload in arrivals
    ]
    delays_df = coverage.compute_delivery_delays(
        create_df(spark, with_row_ids(rows), "hour_blobs")
    )
    assert_tables_equal(delays_df.drop("symbol", "date"), [(5, 2, 1, 1815.5, 3601)])


def test_manifest_drift_is_measured_against_latest_run(spark):
    entries = (
        (2, "2024-01-02", "24.0", "ok"),
        (1, "2024-01-02", "3", "error"),
        (1, "2024-01-03", "23", "ok"),
    )
    assessed_df = assess_ticks(
        ticks(
            spark,
            make_full_day_ticks("2024-01-02") + make_full_day_ticks("2024-01-03", [7]),
        ),
        calendar(spark),
    )
    stale_df = reconciliation.find_stale_manifest_rows(
        assessed_df, create_manifest_df(spark, *entries)
    )
    assert collect_rows(stale_df, "date", "differ") == [
        (day("2024-01-03"), "missing_hours,status")
    ]


def test_reruns_are_compared_in_run_order(runs):
    assert_tables_equal(
        history.diff_reruns(runs).select("outcome", "rows_change"),
        [("improved", 20), ("worsened", -7)],
    )
    assert collect_rows(history.find_non_ok_days(runs), "date", "rows", "runs") == [
        (day("2024-01-31"), 0, 2)
    ]
    day_statuses = collect_rows(
        history.get_all_day_statuses(runs).orderBy("date"), "in_manifest", "rows"
    )
    assert day_statuses == [(True, 30), (True, 0), (False, 0), (False, 0), (True, 2)]


def test_totals_count_each_day_once(spark, runs):
    totals_df = history.summarize_status(
        runs, create_df(spark, [], "report_history")
    ).filter("symbol IS NULL")
    assert collect_rows(
        totals_df, "days", "ok_days", "warn_days", "error_days", "total_ticks"
    ) == [(3, 2, 1, 0, 32)]
    monthly_df = history.summarize_quality_by_period(
        runs, create_df(spark, [], "holiday_dates")
    ).filter("month IS NOT NULL")
    assert_tables_equal(
        monthly_df.select("month", "trading_days", "good_share", "ticks"),
        [(1, 2, 0.5, 30), (2, 0, None, 2)],
    )


def test_reconciles_manifest_with_files_and_archive(spark, runs):
    file_names = [
        f"{SYMBOL}_2024-01-{date}_ticks_utc.parquet" for date in (30, 30, 29, 32)
    ]
    files_df = create_df(
        spark,
        with_row_ids((name, True, 1, None) for name in file_names),
        "stored_files",
    )
    assert collect_rows(history.compare_with_files(runs, files_df)) == [
        (SYMBOL, 2, 30, 1, 1, 2)
    ]
    archive_df = archive(
        spark,
        [
            make_tick(f"2024-{date} 10:00:00")
            for date in ("01-30", "01-31", "02-03", "02-03")
        ],
    )
    verdicts = collect_rows(
        reconciliation.compare_with_manifest(archive_df, runs).orderBy("date"),
        "verdict",
        "difference",
    )
    assert verdicts == [
        ("short", -29),
        ("surplus", 1),
        ("unlisted", None),
        ("unlisted", None),
        ("match", 0),
    ]


def test_null_timestamp_does_not_mask_out_of_order_row(spark):
    rows = [
        make_tick("2024-01-03 10:00:00"),
        make_tick(None, date="2024-01-03"),
        make_tick("2024-01-02 10:00:00"),
    ]
    summary_df = archives.summarize_archive(archive(spark, rows))
    assert collect_rows(
        summary_df, "rows", "null_timestamps", "days", "backward_steps", "is_sorted"
    ) == [(3, 1, 2, 1, False)]


def test_hour_missing_for_two_of_three_symbols_is_shared_outage(spark):
    rows = (
        make_full_day_ticks("2024-01-02", [5, 6])
        + make_full_day_ticks("2024-01-02", [6], OTHER)
        + make_full_day_ticks("2024-01-02", [], "EEEFFF")
    )
    shared_outages_df = coverage.find_shared_outages(
        coverage.find_day_gaps(ticks(spark, rows), calendar(spark))
    )
    assert_tables_equal(shared_outages_df, [(at("2024-01-02 06:00"), 3, 2, 2 / 3)])


def test_liquidity_by_weekday_and_day_type(spark):
    rows = [
        make_tick("2024-01-01 09:00:00", 1.1, 1.1005),
        *(make_tick(f"2024-01-08 09:0{n}:00") for n in range(3)),
    ]
    assert_tables_equal(
        liquidity.build_weekly_profile(ticks(spark, rows)),
        [(SYMBOL, 0, 9, 4, 2, 2, 2, 5, 3, 1)],
    )
    by_day_type_df = liquidity.summarize_liquidity_by_day_type(
        ticks(spark, rows), calendar(spark, "2024-01-01")
    )
    assert_tables_equal(
        by_day_type_df.select("day_type", "relative_activity"),
        [("holiday", 1 / 3), ("ordinary", 1)],
    )


def test_coarser_volatility_sampling_ignores_reverted_move(spark):
    quotes = {
        "2024-01-02 10:00:00": 1.0,
        "2024-01-02 10:01:00": 2.0,
        "2024-01-02 10:01:30": 1.0,
    }
    volatility_df = compute_daily_volatility(
        bars.second_bars(create_price_ticks_df(spark, quotes))
    ).drop("symbol", "date")
    assert_tables_equal(
        volatility_df, [(1, 2, math.sqrt(2) * math.log(2)), (60, 1, 0), (300, 0, None)]
    )
