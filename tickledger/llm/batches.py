"""Handing texts to NumPy in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 1 << 20


class _PickleByValue:
    """Broadcasts pickle classes by name. This makes a value bring them along, so that executors need no install."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(rows: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of fixed size, which each Python worker then loads once."""
    return rows.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def with_arrow_columns(
    rows: DataFrame, compute: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of `schema`, which `compute` makes from one Arrow array per input. Only those leave the JVM."""
    _limit_arrow_batch_size(rows.sparkSession)
    added = StructType.fromDDL(schema)
    layout = to_arrow_schema(added)

    def computed(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*arrays), layout).to_struct_array()

    # Catalyst copies a projected UDF into each filter on its result, but evaluates a generator once.
    result = inline(array(arrow_udf(computed, added)(*inputs)))
    return with_generator_columns(rows, result, added.names)


def with_generator_columns(
    rows: DataFrame, generator: Column, names: list[str]
) -> DataFrame:
    """Add a generator's columns. It may read the columns that they replace."""
    others = [rows[_quote_identifier(name)] for name in rows.drop(*names).columns]
    return rows.select(*others, generator.alias(*names))


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for a function that yields tuples of columns in the order of `schema`."""
    _limit_arrow_batch_size(rows.sparkSession)
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(result, layout) for result in transform(batches))

    run.__name__ = transform.__name__
    return rows.mapInArrow(run, columns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer `key` anew, at the first change of key after every `rows` rows."""
    held, count, last = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        changes = np.flatnonzero(np.r_[keys[0] != last, keys[1:] != keys[:-1]])
        start, last = 0, keys[-1]
        while (place := changes.searchsorted(start + rows - count)) < len(changes):
            yield pa.concat_batches([*held, batch[start : changes[place]]])
            held, count, start = [], 0, changes[place]
        held.append(batch[start:])
        count += len(batch) - start
    if held:
        yield pa.concat_batches(held)


def text_bytes() -> Column:
    """The column `text` in UTF-8, empty where it is null."""
    return coalesce(col("text").cast("binary"), lit(b""))


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, and the offsets at which its values start and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """`values` divided into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(np.fromiter(lengths, np.int64))].astype(np.int32), values
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, … up to each length, one range after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes at which runs of equal values begin."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """A cheap one-to-one mix of unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _to_record_batch(columns: tuple, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Spark's default batch suits narrow rows, but work on texts needs dozens of bytes of memory per byte."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
