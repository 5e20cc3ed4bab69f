"""Tests for the tick-to-event pipeline stages and the quarantine job."""

from tests import by_hand
from tests.building import (
    OTHER,
    SYMBOL,
    make_blob,
    create_blobs_df,
    body,
    day,
    days,
    create_df,
    with_row_ids,
    collect_rows,
    read_parquet_rows,
    with_read_counter,
    make_tick,
    ticks,
    write_table,
)
from tests.comparing import assert_tables_equal, run_sql, parametrize_query
from tickledger.jobs import stages
from tickledger.limits import EventThresholds
from tickledger.operators.bars import second_bars
from tickledger.operators.cleaning import get_valid_ticks
from tickledger.operators.events import detect_market_events, read_adjacent_closes
from tickledger.plans.bars import refresh_tick_stages
from tickledger.plans.signals_sql import SECONDS_TO_EVENTS
from tickledger.schemas import DAILY_TICKS_SCHEMA
from tickledger.sources.releases import VersionedOutput

FIRST = make_tick("2024-01-05 20:59:59", 1.1, 1.1)
SECOND = make_tick("2024-01-05 20:59:59", 1.2, 1.2)
QUOTES = [
    FIRST,
    SECOND,
    FIRST,
    make_tick("2024-01-05 20:59:59.500", 1.3, 1.2),
    make_tick("2024-01-07 22:00:00", 1.25, 1.26),
]


def test_late_duplicate_does_not_change_close_price(spark, folder, tmp_path):
    table = stages.second_bars_table(folder)
    assert stages.write_second_bars(ticks(spark, QUOTES), table) == 2
    assert collect_rows(table.read([FIRST[1]]), "ticks", "open", "close") == [
        (2, 1.1, 1.2)
    ]
    assert (tmp_path / "_last_run.json").read_text() == '{"ticks": 5, "left_out": 2}\n'


def test_ticks_are_read_once_for_counts_and_once_for_bars(spark, folder):
    for _ in range(2):
        raw_df, read_counter = with_read_counter(ticks(spark, QUOTES))
        assert stages.write_second_bars(raw_df, stages.second_bars_table(folder)) == 2
        assert read_counter.value == 2 * len(QUOTES)


def test_null_keys_and_duplicates_count_as_dropped(spark, folder):
    table = stages.second_bars_table(folder)
    assert stages.write_second_bars(ticks(spark, []), table) == 0
    dirty_rows = [
        FIRST,
        FIRST,
        (None, *FIRST[1:]),
        (SYMBOL, None, *FIRST[2:]),
        make_tick(None, date="2024-01-05"),
    ]
    assert (
        stages.write_second_bars(
            create_df(spark, [(1, *row) for row in dirty_rows], DAILY_TICKS_SCHEMA),
            table,
        )
        == 4
    )
    assert stages.refresh_stages(
        create_blobs_df(spark, []), table, stages.events_table(folder / "_events")
    ).isEmpty()
    assert collect_rows(table.read(), "symbol", "ticks") == [(SYMBOL, 1)]


def test_adjacent_close_lookup_reads_each_date_once_and_expands_only_across_gaps(spark):
    dates = [
        day(f"2024-{month:02d}-{date:02d}")
        for month in (1, 2, 3)
        for date in range(1, 29)
    ]
    quoted_dates = {dates[index] for index in (5, 25, 69, 71)}
    changed_dates = [dates[15], dates[70]]
    dates_read = []

    def fake_read(requested_dates):
        dates_read.extend(requested_dates)
        return days(spark, *map(str, quoted_dates.intersection(requested_dates)))

    closes_df = read_adjacent_closes(
        days(spark, *map(str, changed_dates)), changed_dates, dates, fake_read
    )
    assert_tables_equal(closes_df, [(SYMBOL, date) for date in quoted_dates])
    assert sorted(dates_read) == dates[3:28] + dates[67:74]


def test_reprocessing_one_symbol_preserves_other_symbols(spark, folder):
    bars_table = stages.second_bars_table(folder / "seconds")
    events_table = stages.events_table(folder / "events")
    stages.write_second_bars(
        ticks(spark, QUOTES + [(OTHER, *row[1:]) for row in QUOTES]), bars_table
    )
    stages.write_events(bars_table.read(), events_table)
    before = bars_table.read().toArrow(), events_table.read().toArrow()
    for _ in range(2):
        assert stages.write_second_bars(ticks(spark, QUOTES), bars_table) == 2
        stages.write_events(
            bars_table.read([FIRST[1]]).filter(f"symbol <> '{OTHER}'"), events_table
        )
    assert_tables_equal(bars_table.read(), before[0])
    assert_tables_equal(events_table.read(), before[1])


def test_incremental_refresh_matches_full_rebuild_across_long_gaps(
    spark, folder, tmp_path
):
    bars_table = stages.second_bars_table(folder / "seconds")
    events_table = stages.events_table(folder / "events")
    other_symbol_ticks = [
        make_tick(f"2024-01-{date:02d} 10:00:00", symbol=OTHER) for date in range(1, 31)
    ]
    unchanged_ticks = [
        *other_symbol_ticks,
        make_tick("2024-01-02 10:00:00", 1.1, 1.1),
        make_tick("2024-01-29 10:00:00", 1.2, 1.2),
    ]
    stages.write_second_bars(
        ticks(
            spark,
            [
                *unchanged_ticks,
                make_tick("2024-01-15 10:00:00"),
                make_tick("2024-01-16 10:00:00"),
            ],
        ),
        bars_table,
    )
    stages.write_events(bars_table.read(), events_table)
    unchanged_files = set(tmp_path.glob("*/date=2024-01-20/part-*"))

    # The second day's only record is a crossed quote (bid > ask), so that day has no bars after the refresh.
    blobs = [
        make_blob("2024-01-15", 9, body((0, 120000, 120000, 1, 2))),
        make_blob("2024-01-16", 9, body((0, 1, 2, 1, 2))),
    ]
    rebuilt_df = second_bars(
        ticks(spark, [*unchanged_ticks, make_tick("2024-01-15 09:00:00", 1.2, 1.2)])
    )
    for expected_counts in ({"added": 2, "withdrawn": 3, "revised": 1}, {}):
        changes_df = stages.refresh_stages(
            create_blobs_df(spark, blobs), bars_table, events_table
        )
        assert (
            dict(collect_rows(changes_df.groupBy("change").count())) == expected_counts
        )
        assert_tables_equal(bars_table.read(), rebuilt_df)
        assert_tables_equal(events_table.read(), detect_market_events(rebuilt_df))
    assert set(tmp_path.glob("*/date=2024-01-20/part-*")) == unchanged_files


@parametrize_query(refresh_tick_stages)
def test_refresh_tick_stages(result, data_dir, tmp_path):
    new_ticks = {
        key: ingested.ticks
        for key, ingested in by_hand.expected_ingested_days(data_dir).items()
        if ingested.ticks
    }
    stored_rows = [
        tuple(row.values())[1:]
        for row in run_sql(data_dir, "FROM daily_ticks ORDER BY tick_id").to_pylist()
    ]
    rows = [row for row in stored_rows if row[:2] not in new_ticks] + [
        (*key, *quote) for key in new_ticks for quote in new_ticks[key]
    ]
    write_table(tmp_path, "daily_ticks", with_row_ids(rows))
    old, new = (
        {
            (row.symbol, row.ts_second, row.event_type): row.magnitude
            for row in by_hand.select(path, SECONDS_TO_EVENTS)
        }
        for path in (data_dir, tmp_path)
    )
    changes = dict.fromkeys(new.keys() - old.keys(), "added") | dict.fromkeys(
        old.keys() - new.keys(), "withdrawn"
    )
    changes |= {
        key: "revised"
        for key in old.keys() & new.keys()
        if abs(old[key] - new[key]) > 1e-9
    }
    assert_tables_equal(
        result,
        [(*key, change, old.get(key), new.get(key)) for key, change in changes.items()],
    )


def test_event_detection_uses_configured_thresholds(spark):
    bars_df = second_bars(get_valid_ticks(ticks(spark, QUOTES)))
    lenient_thresholds = EventThresholds(
        price_jump=0.1, feed_gap_seconds=176_400, wide_spread=0.02
    )
    assert detect_market_events(bars_df).count() == 3
    assert collect_rows(
        detect_market_events(bars_df, lenient_thresholds), "event_type", "magnitude"
    ) == [("feed_gap", 176_401.0)]


def test_dry_run_only_creates_output_folders(folder, tmp_path):
    report = stages.run_stages(folder / "ticks", folder / "seconds", folder / "events")
    assert report == stages.StageReport(
        {"ticks": False, "seconds": True, "events": True}
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["events", "seconds"]


def test_quarantine_writes_accepted_and_rejected_ticks(spark, folder, tmp_path):
    stages.quarantine(ticks(spark, QUOTES), VersionedOutput(folder))
    assert sorted(
        read_parquet_rows(tmp_path / "v000001/verdict=accepted", "tick_id")
    ) == [(1,), (2,), (5,)]
    rejected = read_parquet_rows(
        tmp_path / "v000001/verdict=rejected", "tick_id", "bid", "reasons"
    )
    assert sorted(rejected) == [(3, 1.1, "duplicate"), (4, 1.3, "bid_gt_ask")]
