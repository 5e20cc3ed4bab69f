"""Helpers for scratch storage that survives executor loss, caching, and temporary session config overrides."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickledger.errors import MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if unset.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/tickledger/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint so downstream steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config within a `with` block, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_get_partitions_conf_key(spark)))


def min_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Configure at least `count` shuffle partitions within a `with` block, keeping any higher existing value."""
    return session_setting(
        spark,
        _get_partitions_conf_key(spark),
        str(max(count, get_shuffle_partitions(spark))),
    )


def _get_partitions_conf_key(spark: SparkSession) -> str:
    aqe_conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return (
        aqe_conf_key
        if spark.conf.get(aqe_conf_key, None)
        else "spark.sql.shuffle.partitions"
    )
