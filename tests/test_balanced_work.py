"""Tests that operators which split skewed groups give the same results as a single window over each group."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    unix_micros,
    zeroifnull,
)

from tests.building import at, create_df, collect_rows, make_tick, ticks
from tests.comparing import assert_tables_equal
from tests.odd_tables import HOT
from tickledger.operators.archive_layout import DayRangePartitioning
from tickledger.operators.cleaning import merge_duplicates, get_valid_sequence
from tickledger.operators.counters import compute_day_counters
from tickledger.operators.day_layout import DayLayout, split_days
from tickledger.operators.keyed import top_n_per_key, lookup, upsert
from tickledger.operators.runs import merge_runs
from tickledger.operators.slices import (
    SLICE_COLUMN,
    RunningAggregate,
    slice_rows,
    with_slice_number,
)
from tickledger.operators.timeline import (
    with_time_window_columns,
    trailing_frame,
    value_asof,
)
from tickledger.schemas import DAILY_TICKS_SCHEMA
from tickledger.sources.tables import read_parquet, read_table, write_parquet
from tickledger.workspace import session_setting


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key, with ids a million times sparser than the rest."""
    return spark.range(6_000).selectExpr(
        "if(id < 3000, 'hot', concat('k', id div 7)) AS key",
        "if(id < 3000, id * 1000003, -id) AS id",
        "nullif(pmod(hash(id), 50), 0) AS value",
    )


def test_slices_are_balanced_despite_skewed_keys_and_ids(skewed):
    sliced = slice_rows(skewed, ["key"], ["id"])
    sizes = [size for _, size in collect_rows(sliced.cut.groupBy(SLICE_COLUMN).count())]
    assert sum(sizes) == 6_000 and max(sizes) < 300


def test_running_aggregates_span_slice_boundaries(skewed):
    value = col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = slice_rows(skewed, ["key"], ["id"]).with_running(
        total=RunningAggregate.total(value), top=RunningAggregate.highest(value)
    )
    expected_cols = {
        "total": zeroifnull(F.sum(value).over(preceding_window)),
        "top": F.max(value).over(preceding_window),
    }
    assert_tables_equal(actual, skewed.withColumns(expected_cols))


def test_slice_boundaries_from_unrepresentative_or_empty_table_preserve_results(skewed):
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("bigint")
    )
    for sample_df in (skewed.filter("id > 2900000000"), skewed.limit(0)):
        actual = slice_rows(skewed, ["key"], ["id"], like=sample_df).with_position()
        assert_tables_equal(actual, skewed.withColumn("position", row_number))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_above_broadcast_limit_matches_plain_join(spark, skewed, how):
    lookup_df = create_df(
        spark, [("hot", 1), ("k500", 2), ("absent", 3)], "key string, label int"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted_df = lookup(
            skewed, lookup_df, ["key"], spread_by="id", how=how, max_broadcast_rows=2
        )
        assert_tables_equal(salted_df, skewed.join(lookup_df, "key", how))


def test_lookup_salts_only_hot_keys(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.createDataFrame(skewed.toArrow())
    joined_df = lookup(
        df, df.select("key").distinct(), ["key"], spread_by="id", max_broadcast_rows=2
    )
    partitions_per_key = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert collect_rows(partitions_per_key.filter("count > 1"), "key") == [("hot",)]


def test_top_n_per_key_above_window_group_limit_threshold(skewed):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = skewed.withColumn("rank", rank).filter("rank <= 1200").drop("rank")
    assert_tables_equal(
        top_n_per_key(skewed, "key", [desc("id")], 1_200, spread_by="id"), expected
    )


def test_upsert_replaces_entire_rows(spark):
    target_df = create_df(spark, [(1, "old"), (2, "old")], "key int, value string")
    updates_df = create_df(spark, [(2, None), (3, "new")], "key int, value string")
    assert_tables_equal(
        upsert(target_df, updates_df, ["key"]), [(1, "old"), (2, None), (3, "new")]
    )


def test_time_windows_span_empty_and_sparse_blocks(spark):
    rng, rows = random.Random(3), []
    for symbol in "abcd":
        time = at("1969-12-31 23:00:00")
        for _ in range(300):
            time += dt.timedelta(
                seconds=rng.choice((0.5, 1, 7, 19, 20, 30, 70, 100, 190, 450))
            )
            rows.append((symbol, time, rng.randrange(1_000)))
    df = create_df(spark, rows, "symbol string, time timestamp, value bigint")

    def build_columns(window):
        return {
            "lag": lag("value").over(window),
            "lead": lead("value").over(window),
            "recent": F.sum("value").over(trailing_frame(window, 20)),
            "then": value_asof("value", window, -20),
            "later": value_asof("value", window, 30),
        }

    expected = df.withColumns(
        build_columns(Window.partitionBy("symbol").orderBy(unix_micros("time")))
    )
    assert_tables_equal(
        with_time_window_columns(
            df, "time", build_columns, before=20, after=30, block=100
        ),
        expected,
    )


def test_runs_are_merged_across_multiple_blocks(spark):
    rows = [
        ("s", n, letter, 1) for n, letter in enumerate("aaaaaaaaaaabcbbbbbaccdccca")
    ]
    segments_df = create_df(
        spark, rows, "symbol string, n int, letter string, size bigint"
    )
    runs_df = merge_runs(
        [segments_df.withColumn("block", expr("n div 4"))],
        block=["block"],
        order=["n"],
        continues=lambda previous: previous("letter") == col("letter"),
        merged={"n": F.min("n"), "letter": F.min("letter"), "size": F.sum("size")},
        keep=col("size") >= 2,
    )
    assert_tables_equal(
        runs_df.drop("symbol"), [(0, "a", 11), (13, "b", 5), (19, "c", 2), (22, "c", 3)]
    )


def split_with_both_layouts(daily_df):
    sizes = {
        (symbol, date): size
        for symbol, date, size in collect_rows(
            daily_df.groupBy("symbol", "date").count()
        )
    }
    return DayLayout(8, sizes).split(daily_df), DayLayout(8).split(daily_df)


def test_only_skewed_day_is_marked_hot(spark, odd_dir, sample_dir):
    assert list(DayLayout.of(read_table(spark, odd_dir, "daily_ticks")).hot_days) == [
        (HOT, dt.date(2025, 11, 5))
    ]
    assert not DayLayout.of(read_table(spark, sample_dir, "daily_ticks")).hot_days


def test_day_layout_scans_input_once(spark, odd_dir):
    daily_df = read_table(spark, odd_dir, "daily_ticks")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        DayLayout.of(daily_df.mapInArrow(count_rows, daily_df.schema)).hot_days
        and rows_read.value == daily_df.count()
    )


def test_hot_day_processing_prunes_other_date_partitions(
    spark, odd_dir, folder, tmp_path
):
    write_parquet(read_table(spark, odd_dir, "daily_ticks"), folder / "ticks", "date")
    days = split_days(read_parquet(folder / "ticks", DAILY_TICKS_SCHEMA))
    for file in set(tmp_path.glob("ticks/*/part-*")) - set(
        tmp_path.glob("ticks/date=2025-11-05/part-*")
    ):
        file.write_text("deliberately broken, so that any further read fails")
    assert days.in_order(["symbol"], ["tick_id"]).cut.count() == days.hot_rows > 0


def test_hot_and_regular_paths_produce_same_ticks_and_counters(spark, odd_dir):
    hot, regular = split_with_both_layouts(read_table(spark, odd_dir, "daily_ticks"))
    assert_tables_equal(
        merge_duplicates(hot).together(), merge_duplicates(regular).together()
    )
    assert_tables_equal(compute_day_counters(hot), compute_day_counters(regular))


def test_hot_and_regular_paths_preserve_signed_zero_and_sum_duplicate_counts(spark):
    volumes = {"10": (-0.0, 0.0, 0.0), "11": (0.0, -0.0)}
    rows = [
        make_tick(f"2024-01-02 {hour}:00:00", volumes=(volume, 1.0))
        for hour in volumes
        for volume in volumes[hour]
    ]
    for days in split_with_both_layouts(ticks(spark, rows)):
        deduped_twice_df = merge_duplicates(merge_duplicates(days)).together()
        assert (
            repr(
                sorted(
                    collect_rows(deduped_twice_df, "tick_id", "bid_volume", "copies")
                )
            )
            == "[(1, -0.0, 3), (4, 0.0, 2)]"
        )


def test_hot_timestamp_is_split_across_slices(spark, odd_dir):
    sequence = get_valid_sequence(read_table(spark, odd_dir, "daily_ticks"))
    hot_timestamp_df = sequence.cut.filter(
        col("timestamp_utc") == at("2025-11-05 20:15:00")
    )
    assert hot_timestamp_df.select(SLICE_COLUMN).distinct().count() >= 3


@pytest.mark.parametrize("day_count", [100, 600])
def test_task_count_scales_to_bound_rows_per_task(spark, day_count):
    sizes = [
        ("AAABBB", dt.date(2024, 1, 1) + dt.timedelta(n), 500_001)
        for n in range(day_count)
    ]
    layout = DayLayout.of_counts(
        create_df(spark, sizes, "symbol string, date date, rows bigint")
    )
    assert layout.rows / layout.tasks <= 1_000_000 and not layout.hot_days


def test_hot_day_sort_parallelism_scales_with_row_count(spark):
    layout = DayLayout(40, {("AAABBB", dt.date(2024, 1, 2)): 40_000_000})
    _, hot_df = layout.split(
        ticks(spark, [make_tick("2024-01-02 09:00:00")] * 2)
    ).sorted_parts(["tick_id"])
    assert "FIRST, 40)" in hot_df._jdf.queryExecution().executedPlan().toString()


def test_archive_partitions_cover_bounded_date_ranges(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(60)]
    daily_df = ticks(spark, [make_tick(f"{date} 09:00:00") for date in dates])
    # Each tick simulates a day with 500,000 rows.
    counts_df = daily_df.select("symbol", "date", lit(500_000).alias("rows"))
    assignments = (
        DayRangePartitioning.of(daily_df, counts=counts_df)
        .by("tick_id")
        .select("date", spark_partition_id())
    )
    actual_dates, partition_ids = zip(*collect_rows(assignments))
    assert (
        list(actual_dates) == dates
        and max(map(partition_ids.count, partition_ids)) <= 3
    )


def test_large_archive_in_stored_order_is_split_across_tasks(spark):
    sizes = [(f"BASE{n:02d}", None, 2_000_000) for n in range(20)]
    layout = DayLayout.of_counts(
        create_df(spark, sizes, "symbol string, date date, rows bigint")
    )
    assert set(layout.hot_days) == {(symbol, None) for symbol, _, _ in sizes}


def test_days_near_target_size_do_not_overfill_archive_partitions(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(60)]
    daily_df = ticks(spark, [make_tick(f"{date} 09:00:00") for date in dates])
    # Each tick simulates a day with this many rows.
    row_count = expr("if(tick_id % 3 = 0, 200000, 950000)")
    partitioning = DayRangePartitioning.of(
        daily_df, counts=daily_df.select("symbol", "date", row_count.alias("rows"))
    )
    assignments = collect_rows(
        partitioning.by("tick_id").select("date", spark_partition_id(), row_count)
    )
    assert [date for date, _, _ in assignments] == dates
    assert (
        max(
            sum(size for _, other, size in assignments if other == partition)
            for _, partition, _ in assignments
        )
        <= 1_250_000
    )


def test_hot_days_get_dedicated_archive_partitions(spark):
    sizes = [150, 150, 1_500, 900, 150, 150, 1_500, 150, 900]
    dates = [
        dt.date(2024, 1, 1) + dt.timedelta(n)
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]
    partitioning = DayRangePartitioning.of(
        ticks(spark, [make_tick(f"{date} 09:00:00") for date in dates])
    )
    hot_dates = {date for _, date in partitioning.layout.hot_days}
    assignments = collect_rows(
        partitioning.by("tick_id").select("tick_id", "date", spark_partition_id())
    )
    assert len(hot_dates) == 4 and [tick_id for tick_id, _, _ in assignments] == list(
        range(1, len(dates) + 1)
    )
    for hot_date in hot_dates:
        hot_partitions = {
            partition for _, date, partition in assignments if date == hot_date
        }
        assert hot_partitions.isdisjoint(
            partition for _, date, partition in assignments if date != hot_date
        )


def test_task_sized_slices_are_balanced(spark):
    sliced_df = with_slice_number(
        spark.range(0, 128_000, numPartitions=4), ["id"], slices=64
    )
    sizes = [size for _, size in collect_rows(sliced_df.groupBy(SLICE_COLUMN).count())]
    assert sum(sizes) == 128_000 and max(sizes) < 3_000
