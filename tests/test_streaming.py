"""Tests for streaming jobs with late data, out-of-order rows and interrupted runs."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest
from tests.building import (
    SYMBOL,
    body,
    calendar,
    day,
    create_df,
    with_row_ids,
    collect_rows,
    table,
    with_read_counter,
    make_tick,
)
from tickledger.operators.day_layout import DayLayout
from tickledger.schemas import DAILY_TICKS_SCHEMA
from tickledger.streaming import ticks


def test_detects_skew_across_batches_without_rescanning_batch(
    spark, folder, monkeypatch
):
    job = ticks.MarketEvents(folder)
    original_split = DayLayout.split
    layouts = []
    scan_counts = []

    def spy_split(self, df):
        layouts.append(self)
        return original_split(self, df)

    monkeypatch.setattr(DayLayout, "split", spy_split)
    for batch_id, price in enumerate((1.1, 1.2)):
        duplicates = [make_tick(f"2024-01-02 09:00:0{batch_id}", price, price)] * 150
        batch_df, read_counter = with_read_counter(
            create_df(
                spark, with_row_ids(duplicates, 150 * batch_id), DAILY_TICKS_SCHEMA
            )
        )
        job.apply_batch(batch_df, batch_id)
        scan_counts.append(read_counter.value / len(duplicates))
    # One scan each for the batch's periods, the log and the bars. Bars for skewed days need one more scan.
    assert scan_counts == [3, 4]
    assert [layout.hot_days for layout in layouts] == [
        {},
        {(SYMBOL, day("2024-01-02")): 300},
    ]
    assert collect_rows(job.read(), "event_type") == [("price_jump",)]


def test_empty_batches_nulls_and_duplicate_ids_add_no_events(spark, folder):
    job = ticks.MarketEvents(folder)
    first_tick = make_tick("2024-01-02 09:00:00")
    later_tick = make_tick("2024-01-02 10:00:00")
    dirty_rows = [
        first_tick,
        first_tick,
        (SYMBOL, None, *first_tick[2:]),
        make_tick(None, date="2024-01-02"),
        make_tick("2024-01-02 09:30:00", None),
    ]
    for batch_id, rows in enumerate(
        [dirty_rows, [], [first_tick, later_tick, (None, *later_tick[1:])]]
    ):
        job.apply_batch(
            create_df(spark, [(1, *row) for row in rows], DAILY_TICKS_SCHEMA), batch_id
        )
    assert collect_rows(job.read(), "symbol", "event_type", "magnitude") == [
        (SYMBOL, "feed_gap", 3600.0)
    ]
