"""Helpers for building small test inputs. All symbols and quotes in the tests are synthetic."""

import datetime as dt
import lzma
import struct
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tickledger.operators.calendar import build_day_calendar
from tickledger.schemas import (
    DAILY_TICKS_SCHEMA,
    HOUR_BLOBS_SCHEMA,
    INPUT_TABLE_SCHEMAS,
)

NAN, INF = float("nan"), float("inf")
SYMBOL, OTHER = "AAABBB", "CCCDDD"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(table(rows, INPUT_TABLE_SCHEMAS.get(schema, schema)))


def write_table(output_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(
        table(rows, INPUT_TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
    )


def make_tick(
    time: str | None,
    bid=1.1,
    ask=1.1001,
    volumes=(1.0, 2.0),
    date: str | None = None,
    symbol=SYMBOL,
) -> tuple:
    """Build a daily tick row without an id. `date` defaults to the date part of `time`."""
    return (symbol, day(date or time[:10]), time and at(time), bid, ask, *volumes)


def with_row_ids(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def ticks(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, with_row_ids(rows), DAILY_TICKS_SCHEMA)


def archive(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(
        spark,
        with_row_ids((symbol, *quote) for symbol, _, *quote in rows),
        "archive_ticks",
    )


def make_full_day_ticks(
    date: str, skip_hours: Iterable[int] = (), symbol: str = SYMBOL
) -> list[tuple]:
    """Build one valid tick for each hour of the day not in `skip_hours`."""
    return [
        make_tick(f"{date} {hour:02d}:30:00", symbol=symbol)
        for hour in range(24)
        if hour not in skip_hours
    ]


def calendar(spark: SparkSession, *holidays: str) -> DataFrame:
    return build_day_calendar(
        create_df(spark, [(day(date), "Closed") for date in holidays], "holiday_dates")
    )


def body(*records: tuple, stray: bytes = b"") -> bytes:
    """Build a compressed hourly file from (milliseconds, ask points, bid points, first size, second size) records."""
    payload = b"".join(struct.pack(">IIIff", *record) for record in records) + stray
    return lzma.compress(payload, lzma.FORMAT_ALONE, preset=0)


def make_blob(
    date: str, hour: int, content: bytes | None, symbol: str = SYMBOL
) -> tuple:
    """Build an hourly download row without an id."""
    return (
        symbol,
        day(date),
        hour,
        at(f"{date} 23:59:59"),
        content,
        "timed out" if content is None else None,
    )


def create_blobs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, with_row_ids(rows), HOUR_BLOBS_SCHEMA)


def make_full_day_blobs(
    date: str, skip_hours: Iterable[int] = (), symbol: str = SYMBOL
) -> list[tuple]:
    """Build a blob with one valid record for each hour of the day not in `skip_hours`."""
    return [
        make_blob(date, hour, body((5, 110002, 110000, 1.5, 2.25)), symbol)
        for hour in range(24)
        if hour not in skip_hours
    ]


def days(spark: SparkSession, *dates: str, symbol: str = SYMBOL) -> DataFrame:
    return create_df(
        spark, [(symbol, day(date)) for date in dates], "symbol string, date date"
    )


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read across all scans."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def read_parquet_rows(directory: Path | str, *columns: str) -> list[tuple]:
    """Read all Parquet part files under a directory without Spark, ordered by file path and row position."""
    tables = (
        pq.ParquetFile(path).read(list(columns))
        for path in sorted(Path(directory).rglob("part-*.parquet"))
    )
    return [
        tuple(row.values()) for arrow_table in tables for row in arrow_table.to_pylist()
    ]
