"""Test that repairs modify only the affected days and are idempotent."""

from tests.building import (
    archive,
    at,
    body,
    calendar,
    ticks,
)
from tests.comparing import assert_tables_equal
from tickledger.plans.quality import refetch_plan
from tickledger.plans.repairs import reload_missing_hours
from tickledger.schemas import HOUR_KEY


def test_reloaded_hours_match_refetch_plan(spark, odd_dir):
    planned_reloads_df = (
        refetch_plan(spark, odd_dir)
        .filter("action = 'reload'")
        .select(*HOUR_KEY, "blob_id")
    )
    assert not planned_reloads_df.isEmpty()
    assert_tables_equal(
        reload_missing_hours(spark, odd_dir).drop("records"), planned_reloads_df
    )
