"""Tests for feed downloads, named Parquet files, versioned outputs and date-partitioned tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.building import (
    INF,
    NAN,
    SYMBOL,
    at,
    body,
    day,
    days,
    create_df,
    collect_rows,
    read_parquet_rows,
    make_tick,
    ticks,
)
from tests.comparing import assert_tables_equal
from tickledger import workspace
from tickledger.errors import AmbiguousInputError, MissingInputError, SchemaError
from tickledger.operators.calendar import explode_requested_days
from tickledger.schemas import NUMERIC_COLUMNS, QUOTE_COLUMNS
from tickledger.sources import feed as feed_module
from tickledger.sources.day_store import DatePartitionedTable
from tickledger.sources.feed import Feed, build_hourly_paths, download_hours
from tickledger.sources.named_files import (
    ArchiveSearch,
    export_daily_files,
    read_archives,
    read_daily_files,
)
from tickledger.sources.releases import CsvTable, VersionedOutput
from tickledger.sources.tables import read_table


def test_download_retries_errors_and_empty_bodies_with_exponential_backoff(monkeypatch):
    delays = []
    requests = []
    responses = [TimeoutError("slow"), b"", KeyError("no such signature"), b"anything"]

    def fake_read(url, timeout):
        requests.append((url, timeout))
        response = responses.pop(0) if responses else b""
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr("time.sleep", delays.append)
    feed = Feed("file:///feed/", read=fake_read)
    first = feed.download("a")
    second = feed.download("b")
    assert (first["content"], first["error"], first["attempts"]) == (
        b"anything",
        None,
        4,
    )
    assert (second["content"], second["error"], second["attempts"]) == (
        None,
        "empty body",
        5,
    )
    assert delays == [0.05, 0.8, 1.6, 3.2, 0.05, 0.8, 1.6, 3.2, 6.4]
    assert requests[0] == ("file:///feed/a", 60)


def test_download_records_content_or_error_for_each_hour(spark, folder, tmp_path):
    content = body((1, 2, 1, 0, 0))
    file = tmp_path / f"feed/{SYMBOL}/2024/00/02/03h_ticks.bi5"
    file.parent.mkdir(parents=True)
    file.write_bytes(content)
    feed = Feed(
        (tmp_path / "feed").as_uri(),
        connections=2,
        first_retry_wait=0,
        wait_between_hours=0,
    )
    hours_df = build_hourly_paths(
        create_df(spark, [(SYMBOL, day("2024-01-02"))], "symbol string, date date")
    )

    first, second = (
        download_hours(hours_df, feed, folder / "landing").collect() for _ in range(2)
    )
    assert len(first) == len(second) == 24
    assert [
        (row.hour, row.content, row.attempts) for row in first if row.error is None
    ] == [(3, content, 1)]
    assert all(
        row.attempts == 5 and row.content is None for row in first if row.hour != 3
    )
    assert max(row.blob_id for row in first) < min(row.blob_id for row in second)


def test_download_task_count_matches_connection_limit(spark, folder):
    def read_partition_id(url, timeout):
        return bytes([TaskContext.get().partitionId()])

    requests_df = create_df(
        spark, [(1, SYMBOL, day("2024-01-01"), day("2024-03-31"))], "ingest_requests"
    )
    for connections in (3, 8):
        feed = Feed(
            "file:///feed", connections, wait_between_hours=0, read=read_partition_id
        )
        downloads_df = download_hours(
            build_hourly_paths(explode_requested_days(requests_df)), feed, folder
        )
        assert downloads_df.select("content").distinct().count() == connections


def test_interrupted_download_preserves_completed_batches(
    spark, folder, tmp_path, monkeypatch
):
    feed = Feed(
        "file:///feed", wait_between_hours=0, read=lambda *_: b"x", hours_per_wave=48
    )
    original_write = feed_module.write_parquet

    def write_once(*args, **kwargs):
        monkeypatch.setattr(feed_module, "write_parquet", None)
        original_write(*args, **kwargs)

    monkeypatch.setattr(feed_module, "write_parquet", write_once)
    hours_df = build_hourly_paths(days(spark, "2024-01-02", "2024-01-03", "2024-01-04"))
    with pytest.raises(TypeError):
        download_hours(hours_df, feed, folder)
    assert sorted(path.name for path in tmp_path.glob("date=*")) == [
        "date=2024-01-02",
        "date=2024-01-03",
    ]

    monkeypatch.undo()
    assert (
        download_hours(hours_df, feed, folder).count() == 72
        and len(set(read_parquet_rows(tmp_path, "blob_id"))) == 120
    )


def write_quotes(path, timestamps: pa.Array, **options) -> None:
    pq.write_table(
        pa.table(
            {
                "timestamp_utc": timestamps,
                **dict.fromkeys(NUMERIC_COLUMNS, [1.0] * len(timestamps)),
            }
        ),
        path,
        **options,
    )


def test_timestamp_unit_is_detected_per_file(folder, tmp_path):
    timestamps = [
        at("1969-12-31 23:59:59"),
        at("1970-01-01 00:00:01"),
        at("2024-01-02 03:00:00.250"),
    ]
    for day_of_month, unit in enumerate(["ms", "us", "ns"], 1):
        path = tmp_path / f"{SYMBOL}_2024-01-0{day_of_month}_ticks_utc.parquet"
        write_quotes(path, pa.array(timestamps, pa.timestamp(unit, "UTC")))
    assert_tables_equal(
        read_daily_files(folder).select("tick_id", "timestamp_utc"),
        list(enumerate(timestamps)) * 3,
    )


@pytest.mark.parametrize(
    "kind", [pa.int64(), pa.timestamp("ns")], ids=["plain numbers", "INT96"]
)
def test_unknown_timestamp_unit_raises_schema_error(folder, tmp_path, kind):
    write_quotes(
        tmp_path / "old.parquet",
        pa.array([1], kind),
        use_deprecated_int96_timestamps=True,
    )
    with pytest.raises(SchemaError, match="old.parquet"):
        read_archives({SYMBOL: folder / "old.parquet"})


def test_archive_lookup_requires_exactly_one_match(folder, tmp_path):
    (archive_dir := tmp_path / f"{SYMBOL}_ticks_utc_combined_FULL.parquet").mkdir()
    for name, seconds in (("b", [3]), ("a", [9, 1]), ("c", [])):
        write_quotes(
            archive_dir / f"{name}.parquet", pa.array(seconds, pa.timestamp("s", "UTC"))
        )
    archive_df = read_archives({SYMBOL: ArchiveSearch(folder).find(SYMBOL)})
    assert_tables_equal(
        archive_df.selectExpr("archive_row_id", "unix_seconds(timestamp_utc)"),
        [(0, 9), (1, 1), (2, 3)],
    )
    with pytest.raises(MissingInputError):
        ArchiveSearch(folder).find("CCCDDD")
    (tmp_path / f"{SYMBOL}_ticks_utc_combined_OLD.parquet").touch()
    with pytest.raises(AmbiguousInputError, match="FULL.*OLD"):
        ArchiveSearch(folder).find(SYMBOL)


def test_skewed_day_is_exported_as_single_sorted_file(spark, odd_dir, folder):
    daily_df = read_table(spark, odd_dir, "daily_ticks")
    assert (
        export_daily_files(daily_df, folder)
        == daily_df.select("symbol", "date").distinct().count()
    )
    row_index_expr = "bigint(row_number() OVER (PARTITION BY symbol, date ORDER BY tick_id)) - 1 AS tick_id"
    assert_tables_equal(
        read_daily_files(folder),
        daily_df.selectExpr(row_index_expr, "symbol", "date", *QUOTE_COLUMNS),
    )


def test_csv_round_trip_preserves_values(spark, folder):
    rows = list(enumerate([None, "", "\ufdd0", " a\n"]))
    table = CsvTable(folder, "n int, cell string", ["n"])
    table.publish(create_df(spark, rows, table.schema))
    assert_tables_equal(table.read(), rows)


def test_daily_file_round_trip_preserves_values_and_row_order(spark, folder, tmp_path):
    rows = [
        make_tick("2024-01-02 10:00:00.000001", NAN, INF, (None, -1.0)),
        make_tick(None, date="2024-01-02"),
        make_tick("1970-01-01 00:00:01", date="2024-01-02"),
        make_tick("2024-01-03 00:00:00", symbol="CCCDDD"),
    ]
    assert export_daily_files(ticks(spark, rows), folder / "with space") == 2
    assert sorted(path.name for path in (tmp_path / "with space").iterdir()) == [
        f"{SYMBOL}_2024-01-02_ticks_utc.parquet",
        "CCCDDD_2024-01-03_ticks_utc.parquet",
    ]
    assert_tables_equal(
        read_daily_files(folder / "with space"),
        [(tick_id, *row) for tick_id, row in zip((0, 1, 2, 0), rows)],
    )


def test_reads_only_matching_file_names_regardless_of_timestamp_unit(folder, tmp_path):
    def write_file(name, unit="us", zone="UTC"):
        nanos = pa.array([1_704_189_600_123_456_789], pa.timestamp("ns", zone))
        timestamps = nanos.cast(pa.timestamp(unit, zone), safe=False)
        pq.write_table(
            pa.table(
                {"timestamp_utc": timestamps, **dict.fromkeys(NUMERIC_COLUMNS, [1.0])}
            ),
            tmp_path / name,
        )

    daily_name = f"{SYMBOL}_2024-01-02_ticks_utc.parquet"
    for invalid_name in (
        f"{daily_name}.tmp",
        daily_name.lower(),
        daily_name.replace("01-02", "02-30"),
    ):
        write_file(invalid_name)
    write_file(f"{SYMBOL}_ticks_utc_combined_20240102_20240103.parquet", "ns")
    (tmp_path / "notes.txt").write_text("not Parquet")
    with pytest.raises(MissingInputError):
        read_daily_files(folder)

    write_file(daily_name)
    write_file(daily_name.replace("01-02", "01-03"), "ns", zone=None)
    timestamp = at("2024-01-02 10:00:00.123456")
    expected = [(day("2024-01-02"), timestamp), (day("2024-01-03"), timestamp)]
    assert_tables_equal(
        read_daily_files(folder).select("date", "timestamp_utc"), expected
    )
    assert collect_rows(
        read_archives(ArchiveSearch(folder).find_all()), "symbol", "timestamp_utc"
    ) == [(SYMBOL, timestamp)]


def test_incomplete_version_is_not_read_or_reused(folder):
    output = VersionedOutput(folder / "output")
    with pytest.raises(MissingInputError):
        output.current()
    with output.publish() as first_version:
        first_version.create()
    with pytest.raises(OSError), output.publish() as failed_version:
        failed_version.create()
        raise OSError("disk full")
    assert output.current() == first_version
    with output.publish() as third_version:
        assert not third_version.exists()
    assert output.current() == third_version


def test_replace_days_overwrites_or_clears_only_requested_days(spark, folder):
    schema = "symbol string, date date, value int"
    table, (first, second, third) = DatePartitionedTable(folder, schema, ["symbol"]), (
        day(f"2024-01-0{n}") for n in (1, 2, 3)
    )
    assert table.read().isEmpty()
    df = create_df(
        spark,
        [("a", first, 1), ("a", second, 1), ("b", second, 1), ("a", third, 1)],
        schema,
    )
    table.replace_days(df, df)
    table.replace_days(
        create_df(spark, [("a", second, 2)], schema),
        days(spark, str(second), str(third), symbol="a"),
    )
    assert_tables_equal(
        table.read(), [("a", first, 1), ("a", second, 2), ("b", second, 1)]
    )
    assert all("date=2024-01-02" in file for file in table.read([second]).inputFiles())


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingInputError, match="all executors share"):
        workspace.make_unique_path(spark, "scratch")


def test_download_batch_reads_only_its_partitions_and_no_landing_data(
    spark, folder, monkeypatch
):
    feed = Feed(
        "file:///feed", wait_between_hours=0, read=lambda *_: b"x", hours_per_wave=24
    )
    original_read = feed_module.read_parquet
    partitions_read = []

    def spy_read_parquet(source, schema, *partitions):
        partitions_read.extend(
            (source == folder, partition) for partition in partitions
        )
        return original_read(source, schema, *partitions)

    monkeypatch.setattr(feed_module, "read_parquet", spy_read_parquet)
    downloads_df = download_hours(
        build_hourly_paths(days(spark, "2024-01-02", "2024-01-03")), feed, folder
    )
    assert partitions_read == [(False, "date=2024-01-02"), (False, "date=2024-01-03")]
    assert len(set(collect_rows(downloads_df, "blob_id"))) == 48
    assert download_hours(build_hourly_paths(days(spark)), feed, folder).isEmpty()
