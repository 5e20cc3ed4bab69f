"""Shared Parquet and CSV readers and writers."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftleft, substring_index

from tickledger.errors import MissingInputError, ConfigurationError
from tickledger.schemas import INPUT_TABLE_SCHEMAS, column_names
from tickledger.sources.folders import Folder
from tickledger.workspace import session_setting

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `schemas.INPUT_TABLE_SCHEMAS`."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def require_non_empty(rows: DataFrame, description: str) -> DataFrame:
    """Return `rows` unchanged, or raise `MissingInputError` if it is empty."""
    if rows.isEmpty():
        raise MissingInputError(f"There are no {description}")
    return rows


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(folder: Folder, schema: str, *parts: str) -> DataFrame:
    """Read a Parquet table, or only the partitions named in `parts`, with columns in schema order."""
    paths = [(folder / partition).path for partition in parts] or [folder.path]
    df = (
        folder.spark.read.schema(schema).option("basePath", folder.path).parquet(*paths)
    )
    return df.select(*column_names(schema))


@contextmanager
def counting_from_footers(spark: SparkSession) -> Iterator[None]:
    """Push per-partition counts down to Parquet footers. Tables must be both read and counted inside the block."""
    with (
        # Only the DataSource V2 Parquet reader supports aggregate pushdown.
        session_setting(spark, "spark.sql.sources.useV1SourceList", ""),
        session_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        # Tasks read only footers, so each can handle many more files than in a full scan.
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "1g"),
    ):
        yield


def write_parquet(
    rows: DataFrame, folder: Folder, *partition_by: str, mode: str = "error"
) -> None:
    """Write Snappy-compressed Parquet. `overwrite` mode is dynamic: only partitions that receive rows are replaced."""
    if mode == "overwrite" and not partition_by:
        raise ConfigurationError(
            "Only partitions can be replaced; publish a whole table as a new release"
        )
    writer = rows.write.mode(mode).options(
        compression="snappy", partitionOverwriteMode="dynamic"
    )
    # Spark's default, INT96, has no statistics for pruning, and other tools read it without a time zone.
    with session_setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        writer.partitionBy(*partition_by).parquet(folder.path)


def append_partitioned_by_date(rows: DataFrame, folder: Folder) -> None:
    """Append rows partitioned by date, writing a small partition as one file and splitting a large one across tasks."""
    write_parquet(rows.hint("rebalance", "date"), folder, "date", mode="append")


def part_file_number(file_name: Column) -> Column:
    """Return a sort key for the part files of a single write: task number, then file index within the task."""
    # File names are `part-<task>-<id>.c<index>.<extensions>`. This may run per row, where a regex would be too slow.
    task_number = substring_index(substring_index(file_name, "-", 2), "-", -1)
    file_index = substring_index(substring_index(file_name, "c", -1), ".", 1)
    return shiftleft(task_number.cast("bigint"), 14) + file_index.cast("bigint")


def read_csv(folder: Folder, schema: str) -> DataFrame:
    """Read CSV files with a header, allowing multiline quoted fields."""
    # By default Spark also reads quoted empty strings as null. A random `nullValue` sentinel keeps them distinct.
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder.path)


def read_external_csv(folder: Folder, schema: str) -> DataFrame:
    """Read CSV written by another tool, with any line ending. The header must match the columns of `schema`."""
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}
    return folder.spark.read.schema(schema).options(**options).csv(folder.path)


def write_csv(rows: DataFrame, folder: Folder, *order_by: str) -> None:
    """Write CSV files globally sorted by `order_by` in file name order. An empty table still gets a header."""
    rows.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv(folder.path)


def write_metrics(file: Folder, **metrics: object) -> None:
    """Write job metrics as a single line of JSON."""
    file.write_text(json.dumps(metrics) + "\n")


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table of immutable facts, in which each `key` is inserted only once."""

    root: Folder
    schema: str
    key: str

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return (
            read_parquet(self.root, self.schema)
            if self.root.exists()
            else create_empty_df(self.root.spark, self.schema)
        )

    def add(self, rows: DataFrame) -> None:
        """Append the rows whose key is not already in the table."""
        write_parquet(
            rows.join(self.read(), self.key, "left_anti"), self.root, mode="append"
        )
