"""Test the physical plan properties that matter at scale: single tick scans, bounded shuffles and predicate pushdown."""

import re

import pytest

from tickledger.operators.archive_layout import DayRangePartitioning
from tickledger.plans import archives, bars, inputs, liquidity, quality, signals


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.tick_spread, 0),
        (quality.dedupe_ticks, 1),
        (quality.quote_issues, 1),
        (quality.price_spikes, 1),
        (signals.realized_volatility, 1),
        (liquidity.approx_tick_gaps, 2),
        (bars.time_weighted_quotes, 2),
        (quality.stale_quote_runs, 2),
        (bars.volume_bars, 4),
        (signals.forward_moves, 4),
        (signals.cusum_events, 4),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_ticks_are_scanned_once(spark, sample_dir, query, shuffles):
    plan = executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


def test_archives_are_deduplicated_and_sorted_with_one_shuffle(spark, sample_dir):
    plan = executed_plan(
        DayRangePartitioning.of(inputs.ticks(spark, sample_dir)).distinct_by_time()
    )
    assert (
        plan.count("FileScan"),
        plan.count("- Exchange "),
        plan.count("InMemoryTableScan"),
    ) == (1, 1, 0)


def test_completeness_query_prunes_price_columns(spark, sample_dir):
    assert "bid" not in executed_plan(quality.completeness_issues(spark, sample_dir))


def test_validity_filters_are_pushed_down_to_scan(spark, sample_dir, capsys):
    liquidity.intraday_profile(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(bid,0.5\).*LessThanOrEqual\(ask,2.5\)",
        plan,
    )


def test_sampling_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        executed_plan(archives.sample_ticks(spark, sample_dir)),
    )
