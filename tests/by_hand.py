"""Naive in-memory Python reference implementations for results that cannot be expressed in SQL."""

import datetime as dt
import itertools
import lzma
import math
import struct
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa

from tests.comparing import run_sql
from tickledger.plans.inputs_sql import REQUESTED_DAYS_CTE, VALID_TICKS_CTE


def to_records(table: pa.Table) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def select(data_dir: str, sql: str) -> list[SimpleNamespace]:
    return to_records(run_sql(data_dir, sql))


def group_by_symbol(rows: list[SimpleNamespace]) -> dict[str, list[SimpleNamespace]]:
    return {
        symbol: list(group)
        for symbol, group in itertools.groupby(rows, lambda row: row.symbol)
    }


def read_valid_ticks(data_dir: str) -> dict[str, list[SimpleNamespace]]:
    """Return the valid ticks for each symbol, ordered by timestamp."""
    return group_by_symbol(
        select(
            data_dir,
            f"WITH {VALID_TICKS_CTE} FROM valid ORDER BY symbol, timestamp_utc, tick_id",
        )
    )


def minute_returns(
    ticks: list[SimpleNamespace],
) -> list[tuple[dt.datetime, float, float]]:
    """Return (minute, close, log return) for each observed minute after the first."""
    closes = {
        tick.timestamp_utc.replace(second=0, microsecond=0): tick.mid for tick in ticks
    }
    pairs = itertools.pairwise(closes.items())
    return [
        (minute, close, math.log(close / prev_close))
        for (_, prev_close), (minute, close) in pairs
    ]


def drift_events(levels: list[int], threshold: int) -> list[tuple[int, int]]:
    """Return (index, drift) for each event detected by a symmetric CUSUM filter."""
    events, pos_sum, neg_sum = [], 0, 0
    for index in range(1, len(levels)):
        change = levels[index] - levels[index - 1]
        pos_sum = max(0, pos_sum + change)
        neg_sum = min(0, neg_sum + change)
        if pos_sum >= threshold or neg_sum <= -threshold:
            events.append((index, pos_sum if pos_sum >= threshold else neg_sum))
            pos_sum = neg_sum = 0
    return events


def reversal_events(levels: list[int], threshold: int) -> list[tuple[int, int]]:
    """Return (event index, index of the preceding extreme) for each reversal."""
    events = []
    low_index = 0
    high_index = 0
    direction = None
    for index, level in enumerate(levels):
        if direction != "up" and level - levels[low_index] >= threshold:
            events.append((index, low_index))
            low_index = index
            high_index = index
            direction = "up"
        elif direction != "down" and levels[high_index] - level >= threshold:
            events.append((index, high_index))
            low_index = index
            high_index = index
            direction = "down"
        low_index = index if level < levels[low_index] else low_index
        high_index = index if level > levels[high_index] else high_index
    return events


def simulate_jump_trades(
    ticks: list[tuple],
    jump_threshold: int,
    target: int,
    stop_loss: int,
    timeout: object,
) -> list[tuple]:
    """Backtest the jump strategy on (id, time, bid, ask) ticks priced in points.

    Return (entry id, entry time, exit id, exit time, side, exit reason, profit, equity) for each trade.
    """
    trades, equity, index = [], 0, 1
    while index + 1 < len(ticks):
        change = sum(ticks[index][2:]) - sum(ticks[index - 1][2:])
        if abs(change) <= jump_threshold:
            index += 1
            continue
        entry = ticks[index + 1]
        index = index + 1
        exit_reason = None
        profit = entry[2] - entry[3]
        while not exit_reason and index + 1 < len(ticks):
            index += 1
            _, time, bid, ask = ticks[index]
            profit = bid - entry[3] if change > 0 else entry[2] - ask
            exit_conditions = {
                "target": profit >= target,
                "stop": profit <= -stop_loss,
                "timeout": time - entry[1] >= timeout,
            }
            exit_reason = next(filter(exit_conditions.get, exit_conditions), None)
        equity = equity + profit
        side = "long" if change > 0 else "short"
        trades.append(
            (*entry[:2], *ticks[index][:2], side, exit_reason or "end", profit, equity)
        )
    return trades


def garch_loss(returns: list[float], alpha: float, beta: float) -> float:
    long_run_variance = variance = sum(r * r for r in returns) / len(returns)
    total = 0.0
    for r in returns:
        total += math.log(variance / long_run_variance) + r * r / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * r * r + beta * variance
        )
    return total / len(returns)


def requested_days(data_dir: str) -> list[tuple[str, dt.date]]:
    return sorted(
        (row.symbol, row.date)
        for row in select(data_dir, f"WITH {REQUESTED_DAYS_CTE} FROM requested")
    )


def read_downloads(data_dir: str) -> list[SimpleNamespace]:
    """Return all downloads in arrival order with decoded `payload` and `ticks`; both are None for unreadable blobs."""
    rows = select(data_dir, "FROM hour_blobs ORDER BY blob_id")
    for row in rows:
        try:
            row.payload = lzma.decompress(row.content or b"?")
        except lzma.LZMAError:
            row.payload = row.ticks = None
            continue
        hour_start = dt.datetime.combine(row.date, dt.time(row.hour), dt.UTC)
        records = struct.iter_unpack(
            ">IIIff", row.payload[: len(row.payload) // 20 * 20]
        )
        row.ticks = [
            (
                hour_start + dt.timedelta(milliseconds=offset),
                bid / 1e5,
                ask / 1e5,
                *sizes,
            )
            for offset, ask, bid, *sizes in records
        ]
    return rows


def expected_ingested_days(
    data_dir: str,
) -> defaultdict[tuple[str, dt.date], SimpleNamespace]:
    """Map any (symbol, date) to its readable `hours`, deduplicated `ticks` in time order, and `dropped` count."""
    latest_by_hour = {
        (row.symbol, row.date, row.hour): row.ticks
        for row in read_downloads(data_dir)
        if row.ticks is not None
    }
    days = defaultdict(lambda: SimpleNamespace(hours=[], ticks=[], dropped=0))
    for (symbol, date, hour), ticks in sorted(latest_by_hour.items()):
        days[symbol, date].hours.append(hour)
        days[symbol, date].ticks += ticks
    for day in days.values():
        distinct = list({repr(tick): tick for tick in day.ticks}.values())
        day.dropped, day.ticks = len(day.ticks) - len(distinct), sorted(
            distinct, key=lambda tick: tick[0]
        )
    return days


def expected_ingest_manifest(
    data_dir: str, days: list[tuple[str, dt.date]]
) -> list[tuple]:
    """Return the manifest rows expected from ingesting the given days."""
    holidays = {row.date for row in select(data_dir, "FROM holiday_dates")}
    ingested = expected_ingested_days(data_dir)
    rows = []
    for symbol, date in days:
        day = ingested[symbol, date]
        times = [tick[0] for tick in day.ticks]
        missing_hours = [hour for hour in range(24) if hour not in day.hours]
        is_closed = (
            date.weekday() > 4
            or date in holidays
            or (date.weekday() == 4 and min(missing_hours, default=24) >= 21)
        )
        gap_count = 0 if is_closed and 2020 <= date.year <= 2026 else len(missing_hours)
        duplicate_count = len(times) - len(set(times))
        max_spread = max((ask - bid for _, bid, ask, _, _ in day.ticks), default=0)
        all_valid = all(
            time.date() == date
            and 0.5 <= bid <= ask <= 2.5
            and all(0 <= size < math.inf for size in sizes)
            for time, bid, ask, *sizes in day.ticks
        )
        is_error = gap_count > 6 or max_spread > 0.02 or not all_valid
        is_warning = gap_count or duplicate_count > 100 or max_spread > 0.005
        status = "error" if is_error else "warn" if is_warning else "ok"
        time_range = min(times, default=None), max(times, default=None)
        rows.append(
            (
                symbol,
                date,
                len(times),
                *time_range,
                str(missing_hours),
                duplicate_count,
                day.dropped,
                status,
            )
        )
    return rows
