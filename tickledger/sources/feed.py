"""Download hourly files from the quote feed."""

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from tickledger import __version__
from tickledger.functions.clock import hour_start
from tickledger.functions.hours import hours_of_day
from tickledger.functions.names import feed_path
from tickledger.schemas import (
    DAY_KEY,
    DOWNLOAD_SCHEMA,
    HOUR_BLOBS_SCHEMA,
    HOUR_KEY,
    column_names,
)
from tickledger.sources.folders import Folder, staging_folder
from tickledger.sources.tables import (
    append_partitioned_by_date,
    read_parquet,
    write_parquet,
)

LANDING_SCHEMA = f"{HOUR_BLOBS_SCHEMA}, attempts int"

_HOURS_PER_BATCH = 24
_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("content", pa.binary()),
        ("error", pa.string()),
        ("attempts", pa.int32()),
    ]
)


def read_url(url: str, timeout: float) -> bytes:
    """Return the response body for an `https:`, `http:` or `file:` URL."""
    with urlopen(
        Request(url, headers={"User-Agent": f"tickledger/{__version__}"}),
        timeout=timeout,
    ) as response:
        return response.read()


@dataclass(frozen=True)
class Feed:
    """Endpoint, throttling and retry settings for the feed. Durations are in seconds.

    `connections` limits concurrent downloads across the cluster. `read` makes a single attempt and can be
    overridden, for example with a client that signs requests; any exception it raises fails only that attempt.
    Downloads are written in batches of `hours_per_wave` hours, rounded up to whole dates.
    """

    base_url: str
    connections: int = 8
    attempts: int = 5
    timeout: float = 60
    first_retry_wait: float = 0.8
    wait_between_hours: float = 0.05
    read: Callable[[str, float], bytes] = read_url
    hours_per_wave: int = 5_000

    def download(self, path: str) -> dict:
        """Download one hourly file with exponential backoff and return a record with its content or last error."""
        content, error, attempt_count = None, None, 0
        while content is None and attempt_count < self.attempts:
            if delay := (
                self.first_retry_wait * 2 ** (attempt_count - 1)
                if attempt_count
                else self.wait_between_hours
            ):
                time.sleep(delay)
            attempt_count += 1
            try:
                content = (
                    self.read(f"{self.base_url.rstrip('/')}/{path}", self.timeout)
                    or None
                )
                error = None if content else "empty body"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return {
            "fetched_at": time.time_ns() // 1_000,
            "content": content,
            "error": error,
            "attempts": attempt_count,
        }


def build_hourly_paths(days: DataFrame) -> DataFrame:
    """Explode each (symbol, date) into 24 hourly rows with their start time and feed path."""
    hours = days.select(*DAY_KEY, explode(hours_of_day()).alias("hour"))
    return hours.withColumns(
        {"hour_start": hour_start("date", col("hour")), "path": feed_path()}
    )


def download_hours(hours: DataFrame, feed: Feed, landing: Folder) -> DataFrame:
    """Download each row's `path`, append one row per hour to the `landing` table and return the new rows.

    The table is partitioned by date. Dates are downloaded and committed in batches that each use all connections, so
    an interrupted run keeps its completed batches and losing an executor only reruns its share of the current batch.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HOURS_PER_BATCH):
                requests = batch.slice(start, _HOURS_PER_BATCH)
                responses = pa.RecordBatch.from_pylist(
                    list(map(feed.download, requests["path"].to_pylist())),
                    _RESPONSE_SCHEMA,
                )
                yield pa.record_batch(
                    [*requests.select(HOUR_KEY).columns, *responses.columns],
                    [*HOUR_KEY, *_RESPONSE_SCHEMA.names],
                )

    def ingest_batch(batch_hours: DataFrame, next_id: int) -> int:
        # Each task downloads sequentially, so the task count caps concurrency. Repartition by a hash of the key: with
        # the plain columns, Spark could reuse an earlier shuffle and coalesce its few rows into a single task.
        partitioned = batch_hours.repartition(
            feed.connections, xxhash64(*DAY_KEY)
        ).sortWithinPartitions(*HOUR_KEY)
        downloads = partitioned.mapInArrow(
            download_partition, f"{DOWNLOAD_SCHEMA}, attempts int"
        )
        blobs = downloads.withColumn("blob_id", monotonically_increasing_id() + next_id)
        observation = Observation()
        write_parquet(
            blobs.select(*column_names(LANDING_SCHEMA)).observe(
                observation, _next_blob_id()
            ),
            landing,
            "date",
            mode="append",
        )
        return observation.get["next_id"]

    landing.create()
    hours = hours.select(*HOUR_KEY, "path")
    schema = hours.schema.toDDL()
    first_id = next_id = (
        read_parquet(landing, LANDING_SCHEMA).agg(_next_blob_id()).first()[0]
    )
    with staging_folder(landing.spark, "hours") as staging:
        # Partition by date so that each batch reads only its own hours.
        append_partitioned_by_date(hours, staging)
        for dates in _iter_date_batches(
            read_parquet(staging, schema), feed.hours_per_wave
        ):
            next_id = ingest_batch(
                read_parquet(staging, schema, *(f"date={date}" for date in dates)),
                next_id,
            )
    return read_parquet(landing, LANDING_SCHEMA).filter(col("blob_id") >= first_id)


def _next_blob_id() -> Column:
    return (zeroifnull(F.max("blob_id")) + 1).alias("next_id")


def _iter_date_batches(hours: DataFrame, size: int) -> Iterator[list[dt.date]]:
    dates, pending_hours = [], 0
    for date, count in sorted(hours.groupBy("date").count().collect()):
        dates.append(date)
        if (pending_hours := pending_hours + count) >= size:
            yield dates
            dates, pending_hours = [], 0
    if dates:
        yield dates
