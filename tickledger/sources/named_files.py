"""Read and write standalone Parquet quote files whose symbol and dates appear only in the file name, if at all."""

import itertools
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    pmod,
    regexp_replace,
    timestamp_micros,
    when,
    zeroifnull,
)

from tickledger.errors import AmbiguousInputError, MissingInputError, SchemaError
from tickledger.functions.clock import integer_divide
from tickledger.functions.names import daily_file_name, parse_daily_file_name
from tickledger.operators.day_layout import split_days
from tickledger.operators.keyed import lookup
from tickledger.schemas import DAY_KEY, NUMERIC_FIELDS, NUMERIC_COLUMNS, QUOTE_COLUMNS
from tickledger.sources.folders import Folder, normalize_hadoop_uri, staging_folder
from tickledger.sources.tables import read_parquet, require_non_empty, write_parquet
from tickledger.workspace import materialize

_FILE_SCHEMA = pa.schema(
    [
        ("timestamp_utc", pa.timestamp("us", "UTC")),
        *((name, pa.float64()) for name in NUMERIC_COLUMNS),
    ]
)
_DAILY_FILE_GLOB = "??????_????-??-??_ticks_utc.parquet"


class ArchiveSearch:
    """A cached listing of the entries in a folder that match `SYMBOL_ticks_utc_combined_*.parquet`."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._names = defaultdict(list)
        for name in sorted(folder.names()):
            if match := re.fullmatch(r"(.+?)_ticks_utc_combined_.*\.parquet", name):
                self._names[match[1]].append(name)

    def find(self, symbol: str) -> Folder:
        """Return the archive for `symbol`. Exactly one must exist, as merging or choosing among several is unsafe."""
        names = self._names.get(symbol, [])
        if not names:
            raise MissingInputError(
                f"There is no archive of {symbol} in {self._folder.path}"
            )
        if len(names) > 1:
            raise AmbiguousInputError(
                f"{symbol} has several archives in {self._folder.path}: {', '.join(names)}"
            )
        return self._folder / names[0]

    def find_all(self) -> dict[str, Folder]:
        """Map every symbol in the listing to its archive using `find`."""
        if not self._names:
            raise MissingInputError(f"There are no archives in {self._folder.path}")
        return {symbol: self.find(symbol) for symbol in self._names}


def read_daily_files(folder: Folder) -> DataFrame:
    """Read ticks from all files with a valid daily file name. `tick_id` is the zero-based row index in each file."""
    listing = (
        _list_files([folder], _DAILY_FILE_GLOB)
        .withColumns(parse_daily_file_name("file_name"))
        .filter("date IS NOT NULL")
    )
    files = _with_footer_metadata(listing.select("file_path", *DAY_KEY))
    require_non_empty(
        files.filter("rows > 0"), f"daily files with ticks in {folder.path}"
    )
    return _read_quotes([folder], _DAILY_FILE_GLOB, files).select(
        col("row_index").alias("tick_id"), *DAY_KEY, *QUOTE_COLUMNS
    )


def read_archives(paths: Mapping[str, Folder]) -> DataFrame:
    """Read ticks from each symbol's archive: a Parquet file with any name, or a folder of files ordered by name.

    `archive_row_id` is the zero-based row index within the archive.
    """
    if not paths:
        raise MissingInputError("No archive was named")
    unique_paths = list(dict.fromkeys(paths.values()))
    archives = unique_paths[0].spark.createDataFrame(
        pa.table(
            {
                "symbol": list(paths),
                "place": [path.qualified() for path in paths.values()],
            }
        )
    )
    path_or_parent = explode(array("path", regexp_replace("path", "/[^/]*$", "")))
    listing = (
        _list_files(unique_paths, "*")
        .withColumn("place", path_or_parent)
        .join(archives, "place")
    )
    files = _with_footer_metadata(listing.select("file_path", "symbol"))
    for empty_archive in archives.join(files, "symbol", "left_anti").take(1):
        raise MissingInputError(f"There is no Parquet file at {empty_archive.place}")

    preceding_files = (
        Window.partitionBy("symbol")
        .orderBy("file_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ticks = _read_quotes(
        unique_paths,
        "*",
        files.withColumn("offset", zeroifnull(F.sum("rows").over(preceding_files))),
    )
    return ticks.select(
        expr("offset + row_index AS archive_row_id"), "symbol", *QUOTE_COLUMNS
    )


def export_daily_files(
    ticks: DataFrame, folder: Folder, order_by: Sequence[Column | str] = ("tick_id",)
) -> int:
    """Write one file per (symbol, date) for tools that cannot read partitioned tables, and return the file count.

    Spark cannot set output file names, so tasks stream the files out through Arrow. Each file gets its final name only
    once complete, and task retries are idempotent. A hot (skewed) day is sorted and staged in parallel, so the single
    task that writes its file only has to concatenate the parts.
    """
    folder.create()
    output_uri = folder.address()

    def write_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, chunks in itertools.groupby(
            _split_by_file(batches), key=lambda item: item[0]
        ):
            yield _write_file(output_uri, file_name, (chunk for _, chunk in chunks))

    def concat_parts(parts: pa.Table) -> pa.Table:
        file_name = parts["file_name"][0].as_py()
        part_uris = sorted(parts["part"].to_pylist())
        return pa.table(
            _write_file(
                output_uri,
                file_name,
                (batch for uri in part_uris for batch in _iter_record_batches(uri)),
            )
        )

    regular_days, *hot_parts = split_days(ticks).sorted_parts(order_by)
    written_files = regular_days.select(
        daily_file_name().alias("file_name"), *QUOTE_COLUMNS
    ).mapInArrow(write_days, "file_name string")
    file_count = written_files.count()
    for sorted_days in hot_parts:
        with staging_folder(folder.spark, "export") as staging:
            write_parquet(
                sorted_days.select(*DAY_KEY, *QUOTE_COLUMNS), staging / "days", *DAY_KEY
            )
            staged = read_parquet(
                staging / "days", "symbol string, date date, bid double"
            )
            parts = staged.select(
                daily_file_name().alias("file_name"),
                col("_metadata.file_path").alias("part"),
            )
            file_count += (
                parts.distinct()
                .groupBy("file_name")
                .applyInArrow(concat_parts, "file_name string")
                .count()
            )
    return file_count


def _list_files(sources: Sequence[Folder], glob_pattern: str) -> DataFrame:
    for source in sources:
        if not source.exists():
            raise MissingInputError(f"There is nothing at {source.path}")
    reader = (
        sources[0].spark.read.format("binaryFile").options(pathGlobFilter=glob_pattern)
    )
    files = reader.load([source.without_globs() for source in sources])
    return files.select("path", "_metadata.file_path", "_metadata.file_name")


def _with_footer_metadata(files: DataFrame) -> DataFrame:
    """Add each file's row count (`rows`) and timestamp `unit`, read from its Parquet footer on the executors."""

    @arrow_udf("rows bigint, unit string")
    def read_footers(uris: pa.Array) -> pa.Array:
        records = []
        for uri in uris.to_pylist():
            with _open_parquet_file(uri) as file:
                arrow_types = dict(
                    zip(file.schema_arrow.names, file.schema_arrow.types)
                )
                physical_types = {
                    column.path: column.physical_type for column in file.schema
                }
                has_required_columns = (
                    set(QUOTE_COLUMNS) <= set(arrow_types)
                    and physical_types.get("timestamp_utc") == "INT64"
                )
                is_readable = has_required_columns and pa.types.is_timestamp(
                    arrow_types["timestamp_utc"]
                )
                records.append(
                    (
                        file.metadata.num_rows,
                        arrow_types["timestamp_utc"].unit if is_readable else None,
                    )
                )
        return pa.array(records, pa.struct({"rows": pa.int64(), "unit": pa.string()}))

    file_metadata = materialize(
        files.select("*", inline(array(read_footers("file_path"))))
    )
    for invalid_file in file_metadata.filter("unit IS NULL").take(1):
        raise SchemaError(
            f"{invalid_file.file_path} lacks a quote column, or its timestamps are not in ms, µs or ns"
        )
    return file_metadata


def _read_quotes(
    sources: Sequence[Folder], glob_pattern: str, files: DataFrame
) -> DataFrame:
    """Read the rows of `files` with `row_index`. Spark rejects nanosecond timestamps, so all are scanned as integers."""
    reader = (
        sources[0]
        .spark.read.schema(f"timestamp_utc bigint, {NUMERIC_FIELDS}")
        .options(pathGlobFilter=glob_pattern)
    )
    quotes = reader.parquet(*(source.without_globs() for source in sources))
    indexed_quotes = quotes.select("*", "_metadata.file_path", "_metadata.row_index")
    raw_timestamp = col("timestamp_utc")
    unit = col("unit")
    from_nanos = integer_divide(raw_timestamp - pmod(raw_timestamp, 1_000), 1_000)
    micros = (
        when(unit == "ms", raw_timestamp * 1_000)
        .when(unit == "ns", from_nanos)
        .otherwise(raw_timestamp)
    )
    enriched_quotes = lookup(
        indexed_quotes, files, ["file_path"], spread_by="row_index"
    )
    return enriched_quotes.withColumn("timestamp_utc", timestamp_micros(micros))


def _open_parquet_file(uri: str) -> pq.ParquetFile:
    file_system, path = FileSystem.from_uri(normalize_hadoop_uri(uri))
    return pq.ParquetFile(path, filesystem=file_system)


def _iter_record_batches(uri: str) -> Iterator[pa.RecordBatch]:
    with _open_parquet_file(uri) as file:
        yield from file.iter_batches()


def _write_file(
    folder_uri: str, file_name: str, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    file_system, root = FileSystem.from_uri(folder_uri)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    with pq.ParquetWriter(
        temp_path, _FILE_SCHEMA, filesystem=file_system, compression="snappy"
    ) as writer:
        for batch in batches:
            writer.write_batch(batch.cast(_FILE_SCHEMA))
    file_system.move(temp_path, f"{root}/{file_name}")
    return pa.record_batch({"file_name": [file_name]})


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file_name"])
        bounds = itertools.pairwise([0, *file_runs.run_ends.to_pylist()])
        for file_name, (start, end) in zip(file_runs.values.to_pylist(), bounds):
            yield file_name, batch.drop_columns("file_name")[start:end]
