"""Tests for archive sampling and row limit validation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, least, lit

from tests.building import (
    archive,
    at,
    calendar,
    day,
    make_full_day_ticks,
    collect_rows,
    ticks,
)
from tests.comparing import assert_tables_equal
from tickledger.jobs import archives as jobs
from tickledger.operators import archives
from tickledger.plans.archives import sample_ticks
from tickledger.plans.quality_sql import DEDUPE_TICKS
from tickledger.sources.tables import read_table

SPLICE = archives.Splice(
    day("2024-01-03"), at("2024-01-04 00:00:00"), day("2024-01-08")
)


def test_sample_is_deterministic_subset_of_archive(spark, data_dir):
    archive_df = read_table(spark, data_dir, "archive_ticks")
    sample_df = sample_ticks(spark, data_dir)
    expected_counts = archive_df.groupBy("symbol").agg(
        least(count("*"), lit(12)).alias("count")
    )
    assert_tables_equal(sample_df.groupBy("symbol").count(), expected_counts)
    assert_tables_equal(
        sample_df.select(*archive_df.columns),
        archive_df.join(sample_df, "archive_row_id", "left_semi"),
    )
    assert_tables_equal(
        archives.sample(archive_df.repartition(5).sortWithinPartitions("bid")),
        archives.sample(archive_df),
    )


def test_sample_is_approximately_uniform_over_row_positions(spark):
    archive_df = spark.range(20_000).selectExpr(
        "id AS archive_row_id", "string(id div 10) AS symbol"
    )
    samples = [
        sorted(collect_rows(archives.sample(archive_df, 3, seed), "archive_row_id"))
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    assert list(
        Counter(row_id % 10 for (row_id,) in samples[0]).values()
    ) == pytest.approx([600] * 10, abs=80)


def test_row_limit_accepts_zero_and_rejects_negative_values(spark):
    archive_df = archive(spark, make_full_day_ticks("2024-01-02"))
    assert archives.tail(archive_df, 0).isEmpty()
    with pytest.raises(ValueError):
        archives.head(archive_df, -1)
