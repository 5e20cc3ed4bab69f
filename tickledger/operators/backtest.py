"""Backtest a trading strategy with fills at the quoted bid and ask, so that profits are net of the spread."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickledger.errors import ConfigurationError
from tickledger.functions.clock import MICROS_PER_SECOND
from tickledger.functions.quotes import to_points
from tickledger.operators.keyed import latest, union_all
from tickledger.operators.recurrence import Block, run_recurrence
from tickledger.operators.slices import SlicedFrame
from tickledger.schemas import PRICE_COLUMNS, TICK_ORDER, column_names

LONG, SHORT = 1, -1


class Position(NamedTuple):
    """A position that is flat (`side` 0), pending entry on the next tick, or open (`is_open`)."""

    side: int = 0
    is_open: int = 0
    price: int = 0
    time: int = 0
    tick_id: int = 0


# A trade's (entry tick index, side). A side of 0 means that no trade follows.
Entry = tuple[int, int]

_NO_ENTRY = (0, 0)
# Entries caused by the previous block: a pending signal enters at index 0, a jump across the boundary at index 1.
_INHERITED_ENTRIES = [(index, side) for index in (0, 1) for side in (LONG, SHORT)]
_INPUT_COLUMNS = ("timestamp_utc", *PRICE_COLUMNS)


@dataclass(frozen=True)
class JumpStrategy:
    """Momentum strategy that follows any move in bid + ask of more than `jump` points, one trade at a time.

    A trade enters on the tick after the signal. It exits on the first later tick that reaches a profit of `target`
    points, a loss of `stop` points, or `holding_seconds` since entry. Signals are ignored while a trade is open.

    Implements `Recurrence`, with the last price level, the equity and the `Position` as state. A trade carried into a
    block can exit only at a new price extreme or a new timestamp within the holding period, so the block summary lists
    those candidate exits and the outcome of the rest of the block after each.
    """

    jump: int = 100
    target: int = 100
    stop: int = 100
    holding_seconds: int = 300

    state_type: ClassVar[str] = "bigint"
    output: ClassVar[str] = (
        "entry_tick_id bigint, entry_ts timestamp, exit_tick_id bigint, exit_ts timestamp, side string, "
        "exit_reason string, profit_points bigint, equity_points bigint"
    )

    def __post_init__(self) -> None:
        if min(self.jump, self.target, self.stop, self.holding_seconds) < 0:
            raise ConfigurationError(
                f"The parameters of a trading rule cannot be negative: {self}"
            )

    def summarize(self, block: Block) -> np.ndarray:
        """Pack the last price level, the candidate exits with their outcome ids, and the (profit, position) outcomes."""
        timestamps = block["timestamp_utc"]
        horizon = (
            timestamps.searchsorted(
                timestamps[0] + self.holding_seconds * MICROS_PER_SECOND
            )
            + 1
        )
        running_extrema = [
            ufunc.accumulate(block[name][:horizon])
            for name in _INPUT_COLUMNS
            for ufunc in (np.maximum, np.minimum)
        ]
        exits = np.flatnonzero(np.r_[True, np.diff(running_extrema).any(axis=0)])

        signals = self._signals(block)
        cache = {_NO_ENTRY: (0, *Position())}
        next_signals, outcome_ids = np.unique(
            signals.searchsorted(exits), return_inverse=True
        )
        entries = [
            *_INHERITED_ENTRIES,
            *(
                self._entry(block, signals, signal_index)
                for signal_index in next_signals
            ),
        ]
        outcomes = [self._outcome(block, signals, entry, cache) for entry in entries]
        exit_table = [
            *(block[name][exits] for name in _INPUT_COLUMNS),
            outcome_ids + len(_INHERITED_ENTRIES),
        ]
        return np.concatenate(
            [[_price_level(block, -1), len(exits)], *exit_table, np.ravel(outcomes)]
        )

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Compute the next state by checking the incoming position at the candidate exits and looking up the outcome."""
        last_level, num_exits = summary[:2]
        exit_table, outcomes = np.split(
            summary[2:], [num_exits * (len(_INPUT_COLUMNS) + 1)]
        )
        *exit_columns, outcome_ids = exit_table.reshape(-1, num_exits)
        ticks = dict(zip(_INPUT_COLUMNS, exit_columns))
        outcomes = outcomes.reshape(-1, 1 + len(Position._fields))
        (equity, position), exit_index = _unpack_state(state), 0
        if position.is_open:
            if (exit_index := self._exit(ticks, position, 0)) is None:
                return np.array([last_level, equity, *position])
            equity += _profit(ticks, position, exit_index)
        entry = self._inherited_entry(state, ticks, exit_index)
        outcome_id = (
            _INHERITED_ENTRIES.index(entry) if entry else outcome_ids[exit_index]
        )
        return np.array(
            [last_level, equity + outcomes[outcome_id, 0], *outcomes[outcome_id, 1:]]
        )

    def replay(self, state: np.ndarray, block: Block) -> Block:
        """Return the trades closed in the block, plus any open trade marked to market at the last tick."""
        equity, rows = _unpack_state(state)[0], []
        for position, exit_index in self._trades(state, block):
            last_index = -1 if exit_index is None else exit_index
            profit = _profit(block, position, last_index)
            reason = (
                "target"
                if profit >= self.target
                else "stop" if profit <= -self.stop else "timeout"
            )
            equity += profit
            entry_exit_fields = (
                position.tick_id,
                position.time,
                block["tick_id"][last_index],
                block["timestamp_utc"][last_index],
            )
            side = "long" if position.side == LONG else "short"
            rows.append(
                (
                    *map(int, entry_exit_fields),
                    side,
                    "end" if exit_index is None else reason,
                    int(profit),
                    int(equity),
                )
            )
        return {
            name: [row[i] for row in rows]
            for i, name in enumerate(column_names(self.output))
        }

    def _trades(
        self, state: np.ndarray, block: Block
    ) -> Iterator[tuple[Position, int | None]]:
        signals = self._signals(block)

        def open_next_trade(flat_from: int) -> tuple[Position, int]:
            inherited = self._inherited_entry(state, block, flat_from)
            entry = inherited or self._entry(
                block, signals, signals.searchsorted(flat_from)
            )
            return _open_position(block, entry), entry[0] + 1

        incoming = _unpack_state(state)[1]
        position, start = (incoming, 0) if incoming.is_open else open_next_trade(0)
        while position.is_open:
            yield position, (exit_index := self._exit(block, position, start))
            if exit_index is None:
                return
            position, start = open_next_trade(exit_index)

    def _outcome(
        self,
        block: Block,
        signals: np.ndarray,
        first_entry: Entry,
        cache: dict[Entry, tuple],
    ) -> tuple:
        """Return the profit from an entry to the block's end and the final position. Memoized, as paths soon converge."""
        entry, path = first_entry, []
        while entry not in cache:
            position = _open_position(block, entry)
            if (exit_index := self._exit(block, position, entry[0] + 1)) is None:
                cache[entry] = (0, *position)
            else:
                path.append((entry, _profit(block, position, exit_index)))
                entry = self._entry(block, signals, signals.searchsorted(exit_index))
        total_profit, *final_position = cache[entry]
        for entry, profit in reversed(path):
            total_profit += profit
            cache[entry] = (total_profit, *final_position)
        return cache[first_entry]

    def _signals(self, block: Block) -> np.ndarray:
        return (
            np.flatnonzero(
                np.abs(np.diff(_price_level(block, slice(None)))) > self.jump
            )
            + 1
        )

    def _entry(self, block: Block, signals: np.ndarray, signal_index: int) -> Entry:
        if signal_index == len(signals):
            return _NO_ENTRY
        tick_index = int(signals[signal_index])
        return tick_index + 1, (
            LONG
            if _price_level(block, tick_index) > _price_level(block, tick_index - 1)
            else SHORT
        )

    def _inherited_entry(
        self, state: np.ndarray, ticks: Block, flat_from: int
    ) -> Entry | None:
        incoming = _unpack_state(state)[1]
        if flat_from > 0:
            return None
        if incoming.side and not incoming.is_open:
            return 0, incoming.side
        change = _price_level(ticks, 0) - state[0] if len(state) else 0
        return (1, LONG if change > 0 else SHORT) if abs(change) > self.jump else None

    def _exit(self, ticks: Block, position: Position, start: int) -> int | None:
        """Return the index of the first exit tick at or after `start`, or None. Scans in chunks that double in size."""
        deadline = position.time + self.holding_seconds * MICROS_PER_SECOND
        chunk_size = 32
        while start < len(ticks["bid"]):
            chunk = slice(start, start + chunk_size)
            profit = _profit(ticks, position, chunk)
            is_exit = (
                (profit >= self.target)
                | (profit <= -self.stop)
                | (ticks["timestamp_utc"][chunk] >= deadline)
            )
            if is_exit.any():
                return start + int(is_exit.argmax())
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return None


def backtest(
    sliced_ticks: SlicedFrame, strategy: JumpStrategy = JumpStrategy()
) -> DataFrame:
    """Return one row per symbol and trade, with its profit and the symbol's cumulative `equity_points`."""
    prices = (to_points(side).alias(side) for side in PRICE_COLUMNS)
    ticks = union_all(sliced_ticks.tables).select(
        "symbol", *sliced_ticks.columns, *TICK_ORDER, *prices
    )
    trades = run_recurrence(ticks, sliced_ticks.columns, TICK_ORDER, strategy)
    # Every block that ends with a trade still open emits a provisional row for it; the latest row has the actual exit.
    return latest(
        trades, ["symbol", "entry_tick_id", "entry_ts"], ["exit_ts", "exit_tick_id"]
    )


def _unpack_state(state: np.ndarray) -> tuple[int, Position]:
    return (
        (int(state[1]), Position(*state[2:].tolist()))
        if len(state)
        else (0, Position())
    )


def _price_level(ticks: Block, index: int | slice) -> np.ndarray:
    return ticks["bid"][index] + ticks["ask"][index]


def _open_position(block: Block, entry: Entry) -> Position:
    index, side = entry
    if not side or index == len(block["bid"]):
        return Position(side)
    price = block["ask" if side == LONG else "bid"][index]
    return Position(
        side, 1, price, block["timestamp_utc"][index], block["tick_id"][index]
    )


def _profit(ticks: Block, position: Position, index: int | slice) -> np.ndarray:
    return position.side * (
        ticks["bid" if position.side == LONG else "ask"][index] - position.price
    )
