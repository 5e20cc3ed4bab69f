"""Synthetic input tables for the tests, including deliberately invalid values and corrupt payloads.

A few thousand rows cover edge cases that are rare in real data: bursts spanning midnight and a daylight saving
transition, gaps exactly at a threshold, ties, duplicates, every kind of invalid number, and one hot (skewed) day that
also contains a heavily duplicated quote and a hot timestamp.
"""

import datetime as dt
import random
from pathlib import Path

from tests.building import (
    INF,
    NAN,
    at,
    make_blob,
    body,
    day,
    make_full_day_ticks,
    make_tick,
    write_table,
)
from tickledger.schemas import MANIFEST_VALUE_COLUMNS

HOT, OTHER, RETIRED = "HOTHOT", "CCCDDD", "OLDOLD"

_TICK_INTERVALS_MS = (
    0,
    0,
    1,
    250,
    400,
    999,
    1_000,
    1_000,
    2_000,
    10_000,
    11_000,
    29_999,
    30_000,
    59_000,
    60_000,
    300_000,
)
_BAD_NUMBERS = (None, NAN, INF, -INF, -1.0, 0.0, 0.5, 2.5, 3.0)


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    daily_rows = _daily_ticks(rng)
    tables = {
        "daily_ticks": daily_rows,
        "archive_ticks": _archive_ticks(rng, daily_rows),
        "hour_blobs": _hour_blobs(rng),
        "ingest_requests": _REQUESTS,
        "legacy_ticks": _legacy_ticks(rng),
        "manifest_history": _manifest_history(rng),
        "report_history": _report_history(rng),
        "stored_files": _stored_files(rng),
    }
    for name, rows in tables.items():
        ids = sorted(rng.sample(range(1 << 50), len(rows)))
        rows_with_ids = [(row_id, *row) for row_id, row in zip(ids, rows)]
        if name in ("ingest_requests", "stored_files"):
            rows_with_ids += rows_with_ids[:3]
        rng.shuffle(rows_with_ids)
        write_table(output_dir, name, rows_with_ids)
    holidays = (
        "2019-12-31",
        "2020-01-01",
        "2021-07-05",
        "2023-01-02",
        "2024-12-25",
        "2025-11-11",
        "2025-11-27",
    )
    write_table(
        output_dir,
        "holiday_dates",
        [(day(date), f'Day "{date[5:]}", closed') for date in holidays],
    )


def _walk(
    rng: random.Random, symbol: str, start: str, count: int, pauses=_TICK_INTERVALS_MS
) -> list[tuple]:
    time = at(start)
    bid = 110_000
    spread = 2
    rows = []
    for i in range(count):
        time += dt.timedelta(milliseconds=rng.choice(pauses))
        if i % 90 < 70:
            bid += rng.choice((-130, -55, -20, -3, -1, 0, 0, 1, 3, 20, 55, 130))
            spread = rng.choice((0, 1, 2, 2, 2, 3, 3, 4) * 6 + (60, 500, 501, 2000))
        spike = 700 if rng.random() < 0.03 else 0
        volumes = rng.choice((0.0, 0.125, 1.5, 62.5, 450.0)), rng.choice(
            (0.0, 0.25, 1.5, 7.75)
        )
        rows.append(
            (
                symbol,
                time.date(),
                time,
                (bid + spike) / 1e5,
                (bid + spike + spread) / 1e5,
                *volumes,
            )
        )
    return rows


def _corrupt_row(rng: random.Random, row: tuple) -> tuple:
    values = list(row)
    for index in rng.sample(range(2, 7), rng.choice((1, 1, 2, 4))):
        shifted_timestamps = [row[2] + dt.timedelta(days=days) for days in (-1, 1)]
        values[index] = rng.choice(
            [None, *shifted_timestamps] if index == 2 else _BAD_NUMBERS
        )
    return tuple(values)


def _daily_ticks(rng: random.Random) -> list[tuple]:
    rows = _walk(rng, HOT, "2025-11-05 00:00:00", 900)
    rows += _walk(rng, HOT, "2025-11-05 20:15:00", 250, pauses=[0])
    for symbol in (HOT, OTHER):
        for start in (
            "10-29 23:50",
            "10-31 20:50",
            "11-02 21:50",
            "11-04 23:52",
            "11-10 23:55",
            "11-12 23:59",
        ):
            rows += _walk(rng, symbol, f"2025-{start}:00", 70)
    rows += _walk(rng, RETIRED, "2019-12-27 23:45:00", 60) + _walk(
        rng, RETIRED, "2020-01-02 10:00:00", 40
    )
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 150)]
    rows += make_full_day_ticks("2025-11-06", [3, 4], OTHER) + make_full_day_ticks(
        "2025-11-07", [21, 22, 23], OTHER
    )
    rows += make_full_day_ticks("2025-11-06", range(7), HOT) + make_full_day_ticks(
        "2025-11-07", [20, 21, 22, 23], HOT
    )
    rows += [
        make_tick("2025-11-06 10:00:00.000001", 1.1, 1.106, symbol=OTHER),
        make_tick("2025-11-03 23:59:58", symbol="ONEONE"),
        make_tick("2025-11-07 00:00:00", symbol="ONEONE"),
        make_tick(None, None, None, (None, None), date="2025-11-03", symbol="BADBAD"),
        make_tick(None, NAN, None, (NAN, None), date="2025-11-03", symbol="BADBAD"),
        make_tick("2025-11-05 12:00:00", INF, INF, symbol="BADBAD"),
    ]
    return rows + [rows[17]] * 600 + rng.choices(rows, k=250)


def _archive_ticks(rng: random.Random, daily_rows: list[tuple]) -> list[tuple]:
    rows = _walk(rng, HOT, "2025-10-24 23:40:00", 150) + _walk(
        rng, "ARCARC", "2025-10-20 09:00:00", 8
    )
    rows += _walk(rng, OTHER, "2025-11-06 02:55:00", 60) + _walk(
        rng, OTHER, "2025-11-01 12:00:00", 20
    )
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 60)]
    for symbol, date, time, bid, ask, *volumes in rng.sample(daily_rows, 1500):
        if symbol in (HOT, OTHER, "BADBAD") and date <= day("2025-11-05"):
            swap_volumes = rng.random() < (0.9 if date == day("2025-10-31") else 0.1)
            rows.append(
                (
                    symbol,
                    date,
                    time,
                    bid,
                    ask,
                    *(volumes[::-1] if swap_volumes else volumes),
                )
            )
    rows += [
        *rng.choices(rows, k=80),
        make_tick(None, date="2025-10-20", symbol="NULNUL"),
    ]
    return [(symbol, *quote) for symbol, _, *quote in rows]


def _hour_blobs(rng: random.Random) -> list[tuple]:
    def make_records(count: int) -> list[tuple]:
        return [
            (rng.randrange(40) * 90_000, 110_002 + rng.randrange(3), 110_000, 1.5, 0.1)
            for _ in range(count)
        ]

    bad_records = [
        (3_600_001, 1 << 31, 7, NAN, -INF),
        (3_600_001, 1 << 31, 7, NAN, -INF),
        (0, 110_600, 110_000, -1, 0),
    ]
    rows = [
        make_blob("2025-11-05", hour, body(*make_records(60)), HOT)
        for hour in range(24)
    ]
    rows += [
        make_blob("2025-11-07", hour, body(*make_records(2)), OTHER)
        for hour in range(21)
    ]
    rows += [
        make_blob("2025-11-07", hour, body(*make_records(2)), HOT) for hour in range(20)
    ]
    rows += [
        make_blob("2025-11-13", 0, body(), HOT),
        make_blob("2025-11-12", 3, None, OTHER),
    ]
    rows += [make_blob("2025-11-20", 23, body(*bad_records), "NEWNEW")]
    duplicates = make_records(3)
    payloads = [
        None,
        b"",
        b"<html>Not found</html>",
        body(*make_records(9))[:-7],
        body(),
        body(stray=b"abc"),
    ]
    payloads += [
        body(*duplicates),
        body(*duplicates, stray=b"\0"),
        body(*make_records(4)),
        body(*bad_records),
    ]
    rows += [
        make_blob("2025-11-06", rng.randrange(8), rng.choice(payloads), symbol)
        for symbol in (HOT, OTHER) * 20
    ]
    return rows + [
        make_blob("2025-11-06", 23, rng.choice(payloads), HOT) for _ in range(80)
    ]


_REQUESTS = [
    (HOT, day("2025-11-05"), day("2025-11-08")),
    (HOT, day("2025-11-07"), day("2025-11-13")),
    (OTHER, day("2025-11-06"), day("2025-11-07")),
    (OTHER, day("2025-11-14"), day("2025-11-10")),
    (OTHER, None, day("2025-11-12")),
    (RETIRED, day("2019-12-28"), day("2020-01-01")),
    ("NEWNEW", day("2025-11-20"), None),
]


def _legacy_ticks(rng: random.Random) -> list[tuple]:
    times = (
        *(
            "2025-10-12T21:09:40.628Z",
            " 2025-10-12 23:59:59.999999999 ",
            "2025-10-12T23:30:00-05:30",
        ),
        *(
            "2025-10-05 02:30:00",
            "2024-02-29 00:00:00+14:00",
            "1760303871692001999",
            "999999999999999999",
        ),
        *(
            "9223372036854775808",
            "17603038716",
            "2025-02-29 00:00:00",
            "2025-10-20 24:00:00",
            "2025-10-20",
        ),
        *(
            "2025-10-20 10:00:00.",
            "2025-10-20 10:00:00\n",
            "2025-10-20t10:00:00",
            "２０２５-10-20 08:00:00",
        ),
        *("NaT", "", None),
    )
    prices = (
        *(
            "1.10001",
            " 1.1 ",
            "+.5",
            "5.",
            "-1.5E+2",
            "1e999",
            "INF",
            "-inf",
            "NaN",
            "",
            "  ",
            None,
        ),
        *(
            "1,2345",
            "1.2d",
            "1.2f",
            "0x1p3",
            "infinity",
            "1e",
            ".",
            "1 2",
            "1.1\t",
            "１.５",
            "9" * 400 + "#",
        ),
    )
    volumes = (0.1, 2.5, -1.0, NAN, INF, None)
    return [
        (
            OTHER,
            times[n % len(times)],
            prices[n % len(prices)],
            rng.choice(prices),
            *rng.choices(volumes, k=2),
        )
        for n in range(120)
    ]


def _run_days(rng: random.Random, count: int) -> list[tuple]:
    """Generate (run, symbol, date) tuples, a third of which are reruns of the same day."""
    start_date = day("2025-10-20")
    days = [
        (rng.choice((HOT, OTHER)), start_date + dt.timedelta(rng.randrange(0, 90, 2)))
        for _ in range(count)
    ]
    days += [(RETIRED, day("2019-12-31"))] + [(HOT, day("2025-11-05"))] * (count // 2)
    return [
        (rng.randrange(60 if date == day("2025-11-05") else 4), symbol, date)
        for symbol, date in days
    ]


def _manifest_history(rng: random.Random) -> list[tuple]:
    counts = ("0", "8", "812", "812.0", " 12.9 ", "-3", "1,812", "1e3", "n/a", "", None)
    times = (
        "2025-11-03 00:00:07.120000+00:00",
        " 2025-11-03 00:00:07+00:00",
        "2025-11-31 00:00:07+00:00",
    )
    times += ("NaT", "", None)
    flags = ("True", "False", " TRUE", "yes", "1", "", None)
    candidates = {
        **dict.fromkeys(("rows", "dup_ts_count", "dropped_dupes"), counts),
        **dict.fromkeys(("min_ts", "max_ts"), times),
        **dict.fromkeys(("is_weekend", "is_us_holiday", "is_expected_data"), flags),
        "missing_hours": (
            "[]",
            "[3, 4]",
            " [1,2,3] ",
            "[3, 4",
            "[1.5]",
            '["3"]',
            "[null]",
            "[[1]]",
            "3",
            "",
            None,
        ),
        "status": ("ok", "ok", "ok", "warn", "error", "OK", "ok ", "fine", "", None),
        "warnings": (
            "[]",
            '["a", "a"]',
            '["a,b", "c\\"d"]',
            '["a"',
            "[1]",
            "['a']",
            '["a"] x',
            "",
            None,
        ),
    }
    return [
        (*run, *(rng.choice(candidates[name]) for name in MANIFEST_VALUE_COLUMNS))
        for run in _run_days(rng, 200)
    ]


def _report_history(rng: random.Random) -> list[tuple]:
    issues = (
        "bad_values",
        "bad_values ",
        "Bad_values",
        "missing_hours",
        "écart",
        "#note",
        "",
    )
    details = (
        'desk says "gap"',
        "two\nlines",
        "dos\r\nend",
        "cr\r",
        " padded ",
        "back\\slash\\",
        '\\"',
    )
    details += ("naïve, 日本", '""', "x" * 6000, "", None)
    runs = [*_run_days(rng, 160), (1, "REPREP", day("2025-11-03"))]
    return [
        (*run, *map(rng.choice, (issues, details, ("warn", "error", None))))
        for run in runs
    ]


def _stored_files(rng: random.Random) -> list[tuple]:
    names = [
        f"{symbol}_{date}_ticks_utc.parquet" for _, symbol, date in _run_days(rng, 40)
    ]
    valid = "FILFIL_2025-11-05_ticks_utc.parquet"
    names += [
        valid,
        valid.lower(),
        f"{valid}.tmp",
        f"{valid} ",
        f"{valid}\n",
        f"X{valid}",
        valid.replace("-", "‐"),
    ]
    names += [
        valid.replace("11-05", "02-30"),
        "FILFIL_ticks_utc_combined_20251001_20251104.parquet",
    ]
    directories = [(valid.replace("05", "06"), False, None, None)]
    return directories + [
        (name, True, rng.choice((0, 900, None)), at("2025-11-14 08:00:00"))
        for name in names
    ]
