"""Tests for the missing-hours and refetch queries against a record-by-record reference decoder."""

import lzma

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.building import (
    at,
    body,
    calendar,
    day,
    days,
    ticks,
)
from tests.comparing import assert_tables_equal, parametrize_query
from tickledger.jobs.archives import rebuild
from tickledger.plans import quality
from tickledger.plans.ingest_sql import FEED_PATH
from tickledger.plans.inputs_sql import COVERAGE_CTE
from tickledger.sources.tables import read_parquet, write_parquet


@parametrize_query(quality.missing_hours_compare)
def test_missing_hours_compare(result, data_dir):
    fetched_days = {(row.symbol, row.date) for row in by_hand.read_downloads(data_dir)}
    ingested = by_hand.expected_ingested_days(data_dir)
    expected = []
    for row in by_hand.select(
        data_dir,
        f"WITH {COVERAGE_CTE} FROM coverage SEMI JOIN daily_ticks USING (symbol, date)",
    ):
        if (row.symbol, row.date) in fetched_days:
            fetch_gaps, data_gaps = set(range(24)) - set(
                ingested[row.symbol, row.date].hours
            ), set(row.missing)
            hour_lists = (
                str(sorted(hours))
                for hours in (
                    fetch_gaps,
                    data_gaps,
                    fetch_gaps - data_gaps,
                    data_gaps - fetch_gaps,
                )
            )
            expected.append((row.symbol, row.date, *hour_lists))
    assert_tables_equal(result, expected)


@parametrize_query(quality.refetch_plan)
def test_refetch_plan(result, data_dir):
    downloads = by_hand.read_downloads(data_dir)
    expected = []
    gaps_sql = "SELECT symbol, date, unnest(unexcused) AS hour FROM coverage"
    for gap in by_hand.select(
        data_dir, f"WITH {COVERAGE_CTE} SELECT *, {FEED_PATH} AS path FROM ({gaps_sql})"
    ):
        hour_key = gap.symbol, gap.date, gap.hour
        attempts = [
            row for row in downloads if (row.symbol, row.date, row.hour) == hour_key
        ]
        latest_blob_id = max(
            (row.blob_id for row in attempts if row.ticks), default=None
        )
        expected.append(
            (
                *hour_key,
                gap.path,
                len(attempts),
                latest_blob_id,
                "download" if latest_blob_id is None else "reload",
            )
        )
    assert_tables_equal(result, expected)
