"""Path-dependent event detection: CUSUM drift and directional changes.

Both algorithms are sequential and operate on integer price levels (see `functions.quotes.level`). They can be
parallelised because a block's dependence on its initial state is short-lived and can be summarised compactly.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickledger.errors import ConfigurationError
from tickledger.functions.clock import truncate_to_second
from tickledger.functions.quotes import level
from tickledger.operators.bars import last_tick_value
from tickledger.operators.keyed import union_all
from tickledger.operators.recurrence import Block, run_recurrence
from tickledger.operators.slices import SlicedFrame, slice_rows
from tickledger.schemas import DAY_KEY, TICK_ORDER
from tickledger.workspace import materialize

_INITIAL_SCAN_SIZE = 256


def _find_first_crossing(
    levels: np.ndarray, metric: Callable[[np.ndarray], np.ndarray], threshold: int
) -> int | None:
    """Return the first index where a running metric reaches the threshold, or None if it never does.

    Scans exponentially growing prefixes so that an early crossing does not require a full scan.
    """
    scan_size = _INITIAL_SCAN_SIZE
    while True:
        reached = metric(levels[:scan_size]) >= threshold
        if reached.any():
            return int(reached.argmax())
        if scan_size >= len(levels):
            return None
        scan_size *= 4


def _drawup(levels: np.ndarray) -> np.ndarray:
    return levels - np.minimum.accumulate(levels)


def _drawdown(levels: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(levels) - levels


def _running_range(levels: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(levels) - np.minimum.accumulate(levels)


@dataclass(frozen=True)
class CusumFilter:
    """Symmetric CUSUM filter.

    The two cumulative sums equal the distances from the minimum and maximum level since the last event, so the
    state is that (min, max) pair, and an event fires when their range reaches `threshold`. For any initial state,
    a block's first event occurs at a new high or low of the block, no later than the point where the block's own
    range reaches the threshold. There are at most `threshold + 1` such candidates, and the block summary stores
    the final state for each.
    """

    threshold: int
    state_type = "bigint"
    output = "ts_second timestamp, drift bigint, level bigint"

    def _next_event(self, levels: np.ndarray, event_index: int) -> int | None:
        offset = _find_first_crossing(
            levels[event_index:], _running_range, self.threshold
        )
        return None if offset is None else event_index + offset

    def _first_event(self, state: np.ndarray, levels: np.ndarray) -> int | None:
        index = self._next_event(np.concatenate([state, levels]), 0)
        return None if index is None else index - len(state)

    def summarize(self, block: Block) -> np.ndarray:
        levels = block["level"]
        find_next_event = cache(
            lambda event_index: self._next_event(levels, event_index)
        )
        last_event_by_start: dict[int, int] = {}

        def compute_final_state(event_index: int) -> tuple[int, int]:
            path = [event_index]
            while (
                path[-1] not in last_event_by_start
                and (next_index := find_next_event(path[-1])) is not None
            ):
                path.append(next_index)
            last_event_by_start.update(
                dict.fromkeys(path, last_event_by_start.get(path[-1], path[-1]))
            )
            tail_levels = levels[last_event_by_start[event_index] :]
            return tail_levels.min(), tail_levels.max()

        first_local_event = find_next_event(0)
        prefix = (
            levels if first_local_event is None else levels[: first_local_event + 1]
        )
        extreme_indices = np.flatnonzero(
            np.diff(_running_range(prefix), prepend=-1)
        ).tolist()
        return np.array(
            [(levels[index], *compute_final_state(index)) for index in extreme_indices]
        ).ravel()

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        candidates = summary.reshape(-1, 3)
        event_index = self._first_event(state, candidates[:, 0])
        if event_index is not None:
            return candidates[event_index, 1:]
        combined_levels = np.concatenate([state, candidates[:, 0]])
        return np.array([combined_levels.min(), combined_levels.max()])

    def replay(self, state: np.ndarray, block: Block) -> Block:
        levels = np.concatenate([state, block["level"]])
        indices, drifts, start = [], [], 0
        while (event_index := self._next_event(levels, start)) is not None:
            segment = levels[start:event_index]
            drawup = levels[event_index] - segment.min()
            drifts.append(
                drawup
                if drawup >= self.threshold
                else levels[event_index] - segment.max()
            )
            indices.append(event_index - len(state))
            start = event_index
        return {
            "ts_second": block["ts_second"][indices],
            "drift": drifts,
            "level": block["level"][indices],
        }


@dataclass(frozen=True)
class ReversalDetector:
    """Directional-change event detector.

    Future events depend on only two past ticks: the extreme from which the last event reversed, and the opposite
    extreme reached since (before the first event, simply the low and the high). Once they are at least a threshold
    apart, running the detector over these two ticks gives the same final state regardless of earlier history.
    States and block summaries are therefore both two ticks, encoded as (level, timestamp, level, timestamp), and
    a block is replayed with the two ticks of its initial state prepended.
    """

    threshold: int
    state_type = "bigint"
    output = "tick_id bigint, timestamp_utc timestamp, level bigint, extreme_level bigint, extreme_ts timestamp"

    def _events(self, levels: np.ndarray) -> list[tuple[int, int]]:
        """Return (event index, preceding extreme index) for each reversal."""
        events, start, metric = [], 0, _running_range
        while (
            offset := _find_first_crossing(levels[start:], metric, self.threshold)
        ) is not None:
            segment = levels[start : start + offset + 1]
            is_up = metric is _drawup or (
                metric is _running_range and segment.argmax() == offset
            )
            events.append(
                (
                    start + offset,
                    start + int(segment.argmin() if is_up else segment.argmax()),
                )
            )
            start = start + offset
            metric = _drawdown if is_up else _drawup
        return events

    def _deciding_ticks(self, ticks: np.ndarray) -> np.ndarray:
        levels = ticks[:, 0]
        events = self._events(levels)
        start = events[-1][1] if events else 0
        return ticks[
            start + np.sort([levels[start:].argmin(), levels[start:].argmax()])
        ].ravel()

    def summarize(self, block: Block) -> np.ndarray:
        return self._deciding_ticks(
            np.column_stack([block["level"], block["timestamp_utc"]])
        )

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return self._deciding_ticks(np.concatenate([state, summary]).reshape(-1, 2))

    def replay(self, state: np.ndarray, block: Block) -> Block:
        levels = np.concatenate([state[0::2], block["level"]])
        timestamps = np.concatenate([state[1::2], block["timestamp_utc"]])
        event_indices, extreme_indices = (
            np.array(self._events(levels), dtype=np.int64).reshape(-1, 2).T
        )
        in_block = event_indices >= len(state) // 2
        event_indices = event_indices[in_block]
        extreme_indices = extreme_indices[in_block]
        return {
            "tick_id": block["tick_id"][event_indices - len(state) // 2],
            "timestamp_utc": timestamps[event_indices],
            "level": levels[event_indices],
            "extreme_level": levels[extreme_indices],
            "extreme_ts": timestamps[extreme_indices],
        }


def detect_drift_events(ticks: DataFrame, threshold: int = 200) -> DataFrame:
    """Emit a CUSUM event whenever the per-second level drifts up or down by `threshold` since the last event."""
    _require_positive(threshold)
    ts_second = truncate_to_second("timestamp_utc").alias("ts_second")
    per_second_levels = ticks.groupBy(*DAY_KEY, ts_second).agg(
        last_tick_value(level()).alias("level")
    )
    events = run_recurrence(
        per_second_levels, ["date"], ["ts_second"], CusumFilter(threshold)
    )
    return events.selectExpr(
        "symbol",
        "ts_second",
        "if(drift > 0, 'up', 'down') AS direction",
        "drift",
        "level",
    )


def detect_reversals(ordered_ticks: SlicedFrame, threshold: int = 400) -> DataFrame:
    """Emit alternating up and down events whenever the level reverses by `threshold` from its last extreme."""
    _require_positive(threshold)
    ticks = union_all(ordered_ticks.tables).select(
        "symbol", *ordered_ticks.columns, *TICK_ORDER, level().alias("level")
    )
    events = materialize(
        run_recurrence(
            ticks, ordered_ticks.columns, TICK_ORDER, ReversalDetector(threshold)
        )
    )
    return (
        slice_rows(events, ["symbol"], TICK_ORDER)
        .with_position("event_no")
        .withColumn("direction", expr("if(level > extreme_level, 'up', 'down')"))
        .select("symbol", "event_no", "direction", *events.columns[1:])
    )


def _require_positive(threshold: int) -> None:
    if threshold <= 0:
        raise ConfigurationError(f"The threshold must be positive, but is {threshold}")
