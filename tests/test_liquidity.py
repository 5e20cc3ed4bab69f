"""Test that estimates stay within their error bounds and fitted spread limits match a reference implementation."""

import statistics

import pytest

from tests import by_hand
from tests.building import collect_rows, make_tick, ticks
from tests.comparing import assert_tables_equal, parametrize_query
from tickledger.operators.liquidity import fit_spread_limits
from tickledger.plans import liquidity
from tickledger.plans.inputs_sql import VALID_TICKS_CTE


@parametrize_query(liquidity.clipped_spread_limits)
def test_clipped_spread_limits(result, data_dir):
    expected = []
    spreads_sql = f"WITH {VALID_TICKS_CTE} SELECT symbol, hour(timestamp_utc) AS hour, list(points) AS spreads FROM valid GROUP BY ALL"
    for group in by_hand.select(data_dir, spreads_sql):
        inliers, passes = group.spreads, 0
        while True:
            mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
            next_inliers = [
                spread for spread in inliers if abs(spread - mean) <= 4 * stddev + 1e-9
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        expected.append(
            (
                group.symbol,
                group.hour,
                len(group.spreads),
                len(inliers),
                passes,
                mean,
                mean + 4 * stddev,
            )
        )
    assert_tables_equal(result, expected)


@pytest.mark.parametrize(("ordinary", "passes"), [(16, 0), (17, 1)])
def test_spread_at_exactly_four_sigma_is_not_clipped(spark, ordinary, passes):
    quotes = [make_tick("2025-11-03 10:00:00", 1.1, 1.10003)] * ordinary + [
        make_tick("2025-11-03 10:00:00", 1.1, 1.1001)
    ]
    assert collect_rows(fit_spread_limits(ticks(spark, quotes)), "kept", "rounds") == [
        (17, passes)
    ]


@parametrize_query(liquidity.approx_tick_gaps)
def test_tick_gap_quantiles_are_observed_values_within_rank_tolerance(result, data_dir):
    gaps_sql = """
    SELECT symbol, hour(timestamp_utc) AS hour, list(gap // 1000) AS gaps FROM (
        SELECT *, epoch_us(timestamp_utc - lag(timestamp_utc) OVER w) AS gap FROM daily_ticks
        WHERE timestamp_utc::DATE = date WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp_utc)
    ) WHERE gap > 0 GROUP BY ALL
    """
    gaps_by_symbol_hour = {
        (row.symbol, row.hour): row.gaps for row in by_hand.select(data_dir, gaps_sql)
    }
    estimates = by_hand.to_records(result)
    assert len(estimates) == len(gaps_by_symbol_hour)
    for row in estimates:
        gaps = gaps_by_symbol_hour[row.symbol, row.hour]
        assert (row.gaps, row.max_ms) == (len(gaps), max(gaps))
        for quantile, estimate in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            assert estimate in gaps
            assert sum(gap < estimate for gap in gaps) / len(gaps) <= quantile + 0.005
            assert sum(gap <= estimate for gap in gaps) / len(gaps) >= quantile - 0.005


@parametrize_query(liquidity.approx_active_seconds)
def test_distinct_counts_are_within_five_percent(result, data_dir):
    counts_sql = """
    SELECT symbol, date_trunc('week', timestamp_utc)::DATE AS week_start, count(*) AS rows,
           count(DISTINCT date_trunc('second', timestamp_utc)) AS seconds,
           count(DISTINCT bid) FILTER (isfinite(bid)) AS bids
    FROM (FROM daily_ticks UNION ALL BY NAME FROM archive_ticks) WHERE timestamp_utc IS NOT NULL
    GROUP BY symbol, ROLLUP (week_start)
    """
    exact_counts = {
        (row.symbol, row.week_start): row
        for row in by_hand.select(data_dir, counts_sql)
    }
    estimates = by_hand.to_records(result)
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row.symbol, row.week_start]
        assert row.rows == expected.rows
        assert (row.active_seconds, row.bid_levels) == pytest.approx(
            (expected.seconds, expected.bids), rel=0.05, abs=3
        )
