"""Test that stateful rules match a sequential reference implementation regardless of block boundaries."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import assert_tables_equal, parametrize_query
from tickledger.operators.backtest import JumpStrategy
from tickledger.operators.recurrence import decayed_sums
from tickledger.operators.turning_points import CusumFilter, ReversalDetector
from tickledger.plans import models, signals

moves = st.lists(
    st.tuples(st.integers(-7, 7), st.integers(0, 4)), min_size=1, max_size=80
)


def run_rule_in_blocks(
    rule, moves: list[tuple[int, int]], *columns: str
) -> tuple[list[int], list[tuple]]:
    """Return the price levels and the rule's output rows, starting a new block at each move whose marker is 0."""
    levels = np.cumsum([move for move, _ in moves])
    block_starts = [
        index for index, (_, marker) in enumerate(moves) if index and not marker
    ]
    state, rows = np.empty(0, np.int64), []
    for indices in np.split(np.arange(len(levels)), block_starts):
        block = {
            "level": levels[indices],
            "ts_second": indices,
            "timestamp_utc": indices,
            "tick_id": indices,
        }
        output = rule.replay(state, block)
        rows += zip(*(output[name] for name in columns))
        state = rule.advance(state, rule.summarize(block))
    return levels.tolist(), rows


@settings(max_examples=400, deadline=None, database=None)
@given(moves, st.integers(1, 15))
def test_drift_events_are_independent_of_block_boundaries(moves, threshold):
    levels, events = run_rule_in_blocks(
        CusumFilter(threshold), moves, "ts_second", "drift"
    )
    assert events == by_hand.drift_events(levels, threshold)


@settings(max_examples=400, deadline=None, database=None)
@given(moves, st.integers(1, 15))
def test_reversals_are_independent_of_block_boundaries(moves, threshold):
    levels, events = run_rule_in_blocks(
        ReversalDetector(threshold), moves, "tick_id", "extreme_ts"
    )
    assert events == by_hand.reversal_events(levels, threshold)


@pytest.mark.parametrize(
    "steps", [[1], [-1, 0, 1], [0] * 9 + [-1, 2]], ids=["ramp", "walk", "crawl"]
)
def test_long_blocks_with_rare_events(steps):
    rng = np.random.default_rng(5)
    random_walk = list(zip(rng.choice(steps, 30_000), rng.integers(0, 5_000, 30_000)))
    levels, events = run_rule_in_blocks(
        CusumFilter(60), random_walk, "ts_second", "drift"
    )
    assert events and events == by_hand.drift_events(levels, 60)
    assert run_rule_in_blocks(
        ReversalDetector(60), random_walk, "tick_id", "extreme_ts"
    )[1] == by_hand.reversal_events(levels, 60)


def test_decayed_sums():
    values = np.random.default_rng(1).normal(size=1_001)
    for decay, sums in zip(
        (0, 0.3, 0.999), decayed_sums(values, np.array([0, 0.3, 0.999]))
    ):
        assert np.allclose(
            sums,
            list(itertools.accumulate(values, lambda acc, value: decay * acc + value)),
        )


@parametrize_query(signals.cusum_events)
def test_cusum_events(result, data_dir):
    expected = []
    for symbol, ticks in by_hand.read_valid_ticks(data_dir).items():
        seconds, levels = zip(
            *{
                tick.timestamp_utc.replace(microsecond=0): tick.level for tick in ticks
            }.items()
        )
        for index, drift in by_hand.drift_events(levels, 200):
            expected.append(
                (
                    symbol,
                    seconds[index],
                    "up" if drift > 0 else "down",
                    drift,
                    levels[index],
                )
            )
    assert_tables_equal(result, expected)


@parametrize_query(signals.directional_changes)
def test_directional_changes(result, data_dir):
    expected = []
    for symbol, ticks in by_hand.read_valid_ticks(data_dir).items():
        for event_number, indices in enumerate(
            by_hand.reversal_events([tick.level for tick in ticks], 400), start=1
        ):
            event, extreme = (ticks[index] for index in indices)
            direction = "up" if event.level > extreme.level else "down"
            event_fields = (
                event.tick_id,
                event.timestamp_utc,
                event.level,
                extreme.level,
                extreme.timestamp_utc,
            )
            expected.append((symbol, event_number, direction, *event_fields))
    assert_tables_equal(result, expected)


@parametrize_query(signals.ewma_volatility)
def test_ewma_volatility(result, data_dir):
    expected = []
    for symbol, ticks in by_hand.read_valid_ticks(data_dir).items():
        variance = None
        for minute, close, r in by_hand.minute_returns(ticks):
            variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
            expected.append((symbol, minute, close, math.sqrt(variance)))
    assert_tables_equal(result, expected)


@parametrize_query(models.garch_fit)
def test_garch_fit_is_no_worse_than_coarse_grid_search(result, data_dir):
    returns_by_symbol = {
        symbol: [r * 1e4 for _, _, r in by_hand.minute_returns(ticks)]
        for symbol, ticks in by_hand.read_valid_ticks(data_dir).items()
    }
    fits = by_hand.to_records(result)
    assert sorted(fit.symbol for fit in fits) == [
        symbol for symbol, returns in returns_by_symbol.items() if len(returns) >= 100
    ]
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert (fit.return_count, fit.base_variance) == (
            len(returns),
            pytest.approx(np.mean(np.square(returns))),
        )
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.loss == pytest.approx(
            by_hand.garch_loss(returns, fit.alpha, fit.beta)
        )
        best_grid_loss = min(
            by_hand.garch_loss(returns, a / 20, b / 20)
            for a in range(20)
            for b in range(20 - a)
        )
        assert fit.loss <= best_grid_loss + 1e-9


@settings(max_examples=600, deadline=None, database=None)
@given(
    moves,
    st.randoms(),
    st.tuples(
        st.integers(0, 12), st.integers(0, 12), st.integers(0, 12), st.integers(0, 9)
    ),
)
def test_trades_are_independent_of_block_boundaries(moves, rng, strategy_params):
    bids = np.cumsum([move for move, _ in moves])
    times = np.cumsum([rng.choice([0, 0, 1, 5]) for _ in moves]) * 1_000_000
    asks = bids + [rng.randrange(3) for _ in moves]
    ticks = {
        "tick_id": np.arange(len(moves)),
        "timestamp_utc": times,
        "bid": bids,
        "ask": asks,
    }
    rule, state, trades_by_entry = (
        JumpStrategy(*strategy_params),
        np.empty(0, np.int64),
        {},
    )
    for indices in np.split(
        ticks["tick_id"], [n for n, (_, marker) in enumerate(moves) if n and not marker]
    ):
        block = {name: values[indices] for name, values in ticks.items()}
        trades_by_entry |= {
            row[0]: row for row in zip(*rule.replay(state, block).values())
        }
        state = rule.advance(state, rule.summarize(block))
    expected = by_hand.simulate_jump_trades(
        list(zip(*ticks.values())), *strategy_params[:3], strategy_params[3] * 1_000_000
    )
    assert list(trades_by_entry.values()) == expected


@parametrize_query(signals.backtest_jump_trades)
def test_backtest_jump_trades(result, data_dir):
    expected = []
    for symbol, ticks in by_hand.read_valid_ticks(data_dir).items():
        quotes = [
            (
                t.tick_id,
                t.timestamp_utc,
                *(math.floor(p * 1e5 + 0.5) for p in (t.bid, t.ask)),
            )
            for t in ticks
        ]
        expected += [
            (symbol, *row)
            for row in by_hand.simulate_jump_trades(
                quotes, 100, 100, 100, dt.timedelta(seconds=300)
            )
        ]
    assert expected
    assert_tables_equal(result, expected)
