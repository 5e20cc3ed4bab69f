"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickledger.sources.folders import staging_folder
from tickledger.workspace import make_unique_path, session_setting

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Hashes do not benefit from dictionary encoding. By default a row group has at least 100 rows, even if each row holds
# an entire index.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table that survives staging cleanup, so it can back a returned DataFrame."""
    return _round_trip_parquet(df, make_unique_path(df.sparkSession, "corpus"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize_table` whose tables are deleted when the context exits."""
    with staging_folder(spark, "corpus") as folder:
        yield lambda df: _round_trip_parquet(df, (folder / uuid.uuid4().hex).path)


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
