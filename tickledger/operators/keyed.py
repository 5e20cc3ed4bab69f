"""Skew-resistant joins and per-key selections."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tickledger.errors import ConfigurationError
from tickledger.schemas import DAY_KEY
from tickledger.workspace import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_PUSHED_SYMBOLS = 1_000

_SAMPLES_PER_TASK = 100


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str | None,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join the large DataFrame `rows` to a narrow lookup `table` with one row per key, such as per symbol or day.

    The table is counted first and, if small, broadcast to avoid shuffling `rows`. Otherwise, hot keys (those with
    more than one task's share of the rows) are salted using the `spread_by` column, which should vary within a key,
    and only their lookup rows are replicated. Pass `spread_by=None` to skip hot key detection when there is no skew.
    Materialize `table` first if it is expensive to compute.
    """
    if table.count() <= max_broadcast_rows:
        return rows.join(broadcast(table), list(keys), how)
    if spread_by is None:
        return rows.join(table, list(keys), how)
    total_rows = rows.count()
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, num_partitions * _SAMPLES_PER_TASK / max(total_rows, 1))
    samples_per_partition = max(1.0, total_rows * fraction / num_partitions)
    sampled = rows.select(*keys).sample(fraction=fraction, seed=0)
    salt_counts = sampled.groupBy(*keys).agg(
        ceil(count("*") / samples_per_partition).alias("_salts")
    )
    # Safe to broadcast: the number of hot keys is roughly bounded by the number of partitions.
    hot_keys = broadcast(materialize(salt_counts.filter("_salts > 1")))
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = table.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def filter_by_days(
    rows: DataFrame, days: DataFrame, spread_by: str = "tick_id"
) -> DataFrame:
    """Filter `rows` to the (symbol, date) pairs in `days`."""
    return lookup(
        rows, days.select(*DAY_KEY), DAY_KEY, spread_by=spread_by, how="left_semi"
    )


def filter_by_symbols(
    rows: DataFrame, table: DataFrame, spread_by: str = "tick_id"
) -> DataFrame:
    """Filter `rows` to the symbols in `table`, using predicate pushdown unless there are too many symbols."""
    symbols = table.select("symbol").distinct()
    if len(symbol_rows := symbols.take(MAX_PUSHED_SYMBOLS + 1)) <= MAX_PUSHED_SYMBOLS:
        return rows.filter(col("symbol").isin([row.symbol for row in symbol_rows]))
    return lookup(rows, symbols, ["symbol"], spread_by=spread_by, how="left_semi")


def filter_by_date_range(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Filter `rows` to the inclusive date range of `days`, using predicate pushdown."""
    min_date, max_date = (
        lit(bound).cast("date")
        for bound in days.agg(F.min("date"), F.max("date")).first()
    )
    return rows.filter(col("date").between(min_date, max_date))


def latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last full row per key according to `order_by`, plus any `extra_aggs` over the key's rows.

    Uses an aggregation rather than a window, so each task shuffles only one candidate per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_rows = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"), *extra_aggs
    )
    return latest_rows.select(*keys, "_row.*", *latest_rows.columns[len(keys) + 1 :])


def replace_keys(
    existing: DataFrame, updates: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Drop the rows of `existing` that match `replaced_keys`, then append all of `updates`."""
    unchanged = existing.join(replaced_keys, replaced_keys.columns, "left_anti")
    return updates.unionByName(unchanged)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `existing`. Rows from `updates` take precedence on matching keys."""
    combined = existing.withColumn("_fresh", lit(False)).unionByName(
        updates.withColumn("_fresh", lit(True))
    )
    return latest(combined, keys, ["_fresh"]).drop("_fresh")


def top_n_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column], n: int, *, spread_by: str
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, without shuffling all of a key's rows to one task."""
    if n < 0:
        raise ConfigurationError(f"The number of rows cannot be negative, but is {n}")

    def keep_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return (
            candidates.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")
        )

    # Up to this threshold, Spark already applies the limit within each task before the shuffle.
    spark = rows.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = keep_top_n(
            rows, key, pmod(F.hash(spread_by), get_shuffle_partitions(spark))
        )
    return keep_top_n(rows, key)
