"""Reconciliation of archives, daily files and manifests.

Tick-level comparisons first find the days present on both sides, usually a small fraction of either, and shuffle
only those. They aggregate by quote instead of joining rows, which avoids fan-out when both sides have duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from tickledger.functions.clock import DAY, period_index, utc_date
from tickledger.functions.quotes import is_finite
from tickledger.operators.archives import GAP, Splice, with_utc_date
from tickledger.operators.calendar import fill_missing_days
from tickledger.operators.cleaning import without_nan
from tickledger.operators.history import get_latest_manifest_fields
from tickledger.operators.keyed import lookup
from tickledger.schemas import DAY_KEY, PRICE_COLUMNS, QUOTE_COLUMNS, VOLUME_COLUMNS
from tickledger.workspace import materialize

# Day index for null timestamps; no valid timestamp is this many days from the epoch.
_NULL_DAY_SENTINEL = 1 << 40


def _count_archive_rows_per_day(archive: DataFrame) -> DataFrame:
    return (
        with_utc_date(archive).groupBy(*DAY_KEY).agg(count("*").alias("archive_rows"))
    )


def _union_shared_days(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union the archive and daily rows that could match the other side, flagging their source with `is_daily`.

    A row is kept if both sides have its symbol and the UTC day of its timestamp; null timestamps count as one day.
    `date` is the declared date of a daily tick, and null for an archive row.
    """
    daily = ticks.select(
        "tick_id", *DAY_KEY, *QUOTE_COLUMNS, lit(True).alias("is_daily")
    )
    combined = daily.union(
        archive.select(
            "archive_row_id", "symbol", lit(None), *QUOTE_COLUMNS, lit(False)
        )
    )
    keyed = combined.withColumn(
        "_day", coalesce(period_index("timestamp_utc", DAY), lit(_NULL_DAY_SENTINEL))
    )
    days = keyed.groupBy("symbol", "_day").agg(
        expr("min(is_daily) <> max(is_daily) AS is_shared")
    )
    shared_days = materialize(days.filter("is_shared"))
    return without_nan(
        lookup(
            keyed, shared_days, ["symbol", "_day"], spread_by="tick_id", how="left_semi"
        )
    )


def compare_counts(archive: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Compare per-day archive row counts with `rows` in `daily_counts`, and flag whether each symbol's totals match.

    Archive rows without a timestamp are counted under a null date.
    """
    daily = daily_counts.filter("rows > 0").select(
        *DAY_KEY, col("rows").alias("daily_rows")
    )
    return (
        daily.unionByName(
            _count_archive_rows_per_day(archive), allowMissingColumns=True
        )
        .groupBy(*DAY_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("daily_rows", "archive_rows")
            )
        )
        .withColumn("difference", expr("archive_rows - daily_rows"))
        .withColumn(
            "symbol_matches",
            F.sum("difference").over(Window.partitionBy("symbol")) == 0,
        )
    )


def compare_with_manifest(archive: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare archive row counts with the latest manifest for every day in each archive's date range."""
    archive_counts = fill_missing_days(
        _count_archive_rows_per_day(archive.filter("timestamp_utc IS NOT NULL"))
    )
    manifest_counts = get_latest_manifest_fields(manifests).withColumnRenamed(
        "rows", "manifest_rows"
    )
    difference = expr("archive_rows - manifest_rows")
    verdict = (
        when(difference == 0, "match")
        .when(difference < 0, "short")
        .when(difference > 0, "surplus")
        .otherwise("unlisted")
    )
    joined = archive_counts.fillna({"archive_rows": 0}).join(
        manifest_counts, list(DAY_KEY), "left"
    )
    return joined.withColumns({"difference": difference, "verdict": verdict})


def find_stale_manifest_rows(assessed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the newly assessed days that do not match the latest manifest, listing mismatched fields in `differ`."""
    latest = get_latest_manifest_fields(manifests, "missing_hours", "status").toDF(
        *DAY_KEY, "listed_rows", "listed_missing_hours", "listed_status"
    )
    match_conditions = {
        "rows": "rows = listed_rows",
        "missing_hours": "replace(missing_hours, ' ') <=> replace(listed_missing_hours, ' ')",
        "status": "status <=> listed_status",
    }
    diff = concat_ws(
        ",",
        *(
            when(~expr(condition), field)
            for field, condition in match_conditions.items()
        ),
    )
    columns = [
        name for field in match_conditions for name in (field, f"listed_{field}")
    ]
    return (
        assessed.join(latest, list(DAY_KEY))
        .select(*DAY_KEY, diff.alias("differ"), *columns)
        .filter("differ <> ''")
    )


def compare_quotes(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count matched and unmatched distinct quotes for each day present on both sides, and find the first mismatch."""
    day = utc_date("timestamp_utc")
    quotes = (
        _union_shared_days(
            archive.filter("timestamp_utc IS NOT NULL"),
            ticks.filter(day == col("date")),
        )
        .groupBy("symbol", *QUOTE_COLUMNS)
        .agg(
            expr("bool_or(NOT is_daily) AS in_archive"),
            expr("bool_or(is_daily) AS in_daily"),
        )
    )
    match_counts = quotes.groupBy("symbol", day.alias("date")).agg(
        expr("count_if(in_archive AND in_daily) AS in_both"),
        expr("count_if(NOT in_daily) AS archive_only"),
        expr("count_if(NOT in_archive) AS daily_only"),
        expr(
            "min(timestamp_utc) FILTER (WHERE in_archive <> in_daily) AS first_difference"
        ),
    )
    return match_counts.filter(
        "in_both + archive_only > 0 AND in_both + daily_only > 0"
    )


def compute_splice_overlap(
    archive: DataFrame, ticks: DataFrame, splice: Splice
) -> DataFrame:
    """For each day a splice would add, count the existing archive rows and the incoming rows that duplicate them."""
    incoming = splice.incoming(ticks)
    quote_counts = (
        _union_shared_days(archive, incoming).groupBy(*DAY_KEY, *QUOTE_COLUMNS).count()
    )
    # Each quote now has one row per declared date, plus one with a null date if it is in the archive.
    in_archive = bool_or(isnull("date")).over(
        Window.partitionBy(*QUOTE_COLUMNS, "symbol")
    )
    duplicates = (
        quote_counts.withColumn("is_held", in_archive)
        .filter("is_held")
        .groupBy(*DAY_KEY)
    )
    return (
        incoming.groupBy(
            *DAY_KEY,
            when(col("piece") == GAP, "gap").otherwise("extension").alias("piece"),
        )
        .agg(count("*").alias("incoming_rows"))
        .join(
            _count_archive_rows_per_day(archive).withColumnRenamed(
                "archive_rows", "base_rows"
            ),
            list(DAY_KEY),
            "left",
        )
        .join(
            duplicates.agg(F.sum("count").alias("doubled_rows")), list(DAY_KEY), "left"
        )
        .fillna(0)
        .withColumn("has_overlap", col("base_rows") > 0)
    )


def detect_swapped_volumes(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count, per day, archive quotes whose bid/ask volumes match or are swapped relative to a daily tick with the
    same timestamp and prices, and flag days where most are swapped. Only finite, unequal volumes can reveal a swap.
    """
    is_comparable = (
        is_finite("bid_volume")
        & is_finite("ask_volume")
        & expr("bid_volume <> ask_volume")
    )
    has_price_key = isnotnull("timestamp_utc") & is_finite("bid") & is_finite("ask")
    candidates = _union_shared_days(archive, ticks).filter(
        has_price_key & (col("is_daily") | is_comparable)
    )
    price_key = ("symbol", "timestamp_utc", *PRICE_COLUMNS)

    # A volume pair has two possible orderings; a bitmask per source records which of them occur.
    order_bit = when(expr("bid_volume < ask_volume"), 1).when(
        expr("bid_volume > ask_volume"), 2
    )
    is_daily = col("is_daily")
    volume_pairs = candidates.groupBy(
        *price_key, least(*VOLUME_COLUMNS), greatest(*VOLUME_COLUMNS)
    ).agg(
        bool_or(is_daily).alias("has_partner"),
        bit_or(when(~is_daily, order_bit)).alias("archived"),
        bit_or(when(is_daily, order_bit)).alias("daily"),
        bit_or(when(is_daily, 3 - order_bit)).alias("daily_exchanged"),
    )
    metric_masks = {
        "compared": "archived",
        "same_order": "archived & daily",
        "swapped": "archived & daily_exchanged",
    }
    counts_by_price = volume_pairs.groupBy(*price_key).agg(
        bool_or("has_partner").alias("has_partner"),
        *(
            zeroifnull(F.sum(bit_count(expr(mask)))).alias(name)
            for name, mask in metric_masks.items()
        ),
    )
    return (
        with_utc_date(counts_by_price.filter("has_partner AND compared > 0"))
        .groupBy(*DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in metric_masks))
        .withColumn("is_swapped", expr("swapped * 2 > compared"))
    )
