"""Streaming jobs that incrementally update tables from a live tick feed.

Each job exposes `start(stream)` and `read()`. Streaming and batch jobs share the same operators, so they produce
the same table from the same ticks, regardless of micro-batch boundaries or arrival order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    window,
)

from tickledger.functions.clock import MINUTE, millis_between, period_start, utc_date
from tickledger.functions.quotes import is_finite, is_valid_tick, spread
from tickledger.limits import (
    DEFAULT_LIMITS,
    DEFAULT_THRESHOLDS,
    EventThresholds,
    QuoteLimits,
)
from tickledger.operators.bars import build_second_bars_from_raw
from tickledger.operators.cleaning import aggregate_copies, without_nan
from tickledger.operators.events import (
    find_affected_periods,
    read_adjacent_closes,
    detect_period_events,
)
from tickledger.operators.keyed import latest, lookup
from tickledger.schemas import (
    DAILY_TICKS_SCHEMA,
    DAY_KEY,
    EVENTS_SCHEMA,
    QUOTE_COLUMNS,
    SECOND_BARS_SCHEMA,
    column_names,
)
from tickledger.sources.folders import Folder
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import create_empty_df, read_parquet, write_parquet
from tickledger.streaming.batch_log import (
    PERIOD_KEY,
    BatchLog,
    PeriodView,
    RevisedTable,
    Touched,
    period_of,
)
from tickledger.streaming.runner import StreamJob
from tickledger.workspace import materialize

_BAR_CLOSES_SCHEMA = (
    "symbol string, date date, ts_second timestamp, close double, max_spread double"
)
_WINDOW_COUNTS_SCHEMA = "symbol string, date date, window_start timestamp, ticks bigint, crossed bigint, wide bigint, max_spread double"


def get_tick_log(root: Folder) -> BatchLog:
    """Return the batch log of ticks ingested by the job under `root`."""
    return BatchLog(root / "ticks", DAILY_TICKS_SCHEMA, ("symbol", "timestamp_utc"))


@dataclass(frozen=True)
class DistinctTicks(StreamJob):
    """Deduplicate the tick stream. Each micro-batch appends only ticks not already stored for its dates."""

    @property
    def _table(self) -> BatchLog:
        return get_tick_log(self.root)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_periods = Touched.by(batch_df, period_of("timestamp_utc"))
        existing_df = batch_periods.select(
            self._table.read(batch_periods.dates, before=batch_id), "timestamp_utc"
        )
        incoming_df = without_nan(batch_df).withColumn("is_new", lit(True))
        ticks_df = incoming_df.unionByName(existing_df.withColumn("is_new", lit(False)))
        self._table.add(
            aggregate_copies(ticks_df, bool_and("is_new").alias("is_new")).filter(
                "is_new"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("tick_id")


@dataclass(frozen=True)
class SecondBars(StreamJob):
    """Maintain one-second bars. Each five-minute period in a micro-batch is recomputed from all its ticks so far."""

    limits: QuoteLimits = DEFAULT_LIMITS

    @property
    def table(self) -> RevisedTable:
        """The output table of one-second bars."""
        return RevisedTable(self.root / "live_seconds", SECOND_BARS_SCHEMA, "ts_second")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(batch_df, batch_id)

    def update(self, batch_df: DataFrame, batch_id: int) -> Touched:
        """Apply a micro-batch and return the periods whose bars were recomputed."""
        bars_view = PeriodView(
            get_tick_log(self.root), "timestamp_utc", self.table, self._bars
        )
        return bars_view.update(batch_df.filter(is_valid_tick(self.limits)), batch_id)

    def _bars(self, ticks_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return build_second_bars_from_raw(ticks_df, self.limits, counts_df)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class MarketEvents(StreamJob):
    """Maintain the events table.

    Late ticks can update or retract events, including those of the next bar, regardless of the time gap.
    """

    limits: QuoteLimits = DEFAULT_LIMITS
    thresholds: EventThresholds = DEFAULT_THRESHOLDS

    @property
    def table(self) -> RevisedTable:
        """The output table of market events."""
        return RevisedTable(self.root / "live_events", EVENTS_SCHEMA, "ts_second")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_job = SecondBars(self.root, self.limits)
        period_col = period_of("ts_second").alias("period")
        batch_periods = bars_job.update(batch_df, batch_id)

        def read_existing_bars(periods: Touched) -> DataFrame:
            log_df = bars_job.table.log.read(periods.dates, before=batch_id)
            return bars_job.table.current(periods.select(log_df, "ts_second")).select(
                *column_names(_BAR_CLOSES_SCHEMA)
            )

        def read_existing_closes(dates: list) -> DataFrame:
            # All bars of this batch's periods are already available, so only closes from earlier batches are needed.
            log_df = closes_table.log.read(dates, before=batch_id)
            return materialize(
                batch_periods.of_symbols(closes_table.current(log_df)).select(
                    "*", period_col
                )
            )

        # This batch recomputed every bar in its periods, so there is no need to read older revisions.
        updated_bars_df = bars_job.table.revisions(
            batch_id, batch_periods.dates
        ).select(*column_names(_BAR_CLOSES_SCHEMA))
        # Store only each period's last bar, since that is all the next period depends on.
        closes_table = RevisedTable(
            self.root / "closes", _BAR_CLOSES_SCHEMA, "ts_second"
        )
        closes_table.revise(
            latest(updated_bars_df.select("*", period_col), PERIOD_KEY, ["ts_second"]),
            batch_id,
        )

        closes_df = read_adjacent_closes(
            batch_periods.periods,
            batch_periods.dates,
            closes_table.log.dates(),
            read_existing_closes,
        )
        affected_periods_df = materialize(
            find_affected_periods(closes_df, batch_periods.periods)
        )
        affected_keys_df = affected_periods_df.select(*PERIOD_KEY)
        next_periods = Touched.by(
            affected_periods_df.filter("NOT is_changed"), col("period")
        )
        events_df = detect_period_events(
            updated_bars_df.unionByName(read_existing_bars(next_periods)),
            closes_df,
            affected_keys_df,
            self.thresholds,
        )
        self.table.revise(events_df, batch_id, replaced=affected_keys_df)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class LatestQuotes(StreamJob):
    """Track each symbol's latest valid quote and its lag behind the latest quote across all symbols.

    All distinct quotes at a symbol's latest timestamp are kept in state, because a late duplicate with a lower
    `tick_id` can change the result of the tie-break.
    """

    limits: QuoteLimits = DEFAULT_LIMITS

    def _stored(self, table_name: str) -> DataFrame:
        version_dir = VersionedOutput(self.root / "quotes").latest()
        return (
            create_empty_df(self.root.spark, DAILY_TICKS_SCHEMA)
            if version_dir is None
            else read_parquet(version_dir / table_name, DAILY_TICKS_SCHEMA)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks_df = self._stored("contenders").unionByName(
            batch_df.filter(is_valid_tick(self.limits))
        )
        max_timestamps_df = materialize(
            ticks_df.groupBy("symbol").agg(
                F.max("timestamp_utc").alias("timestamp_utc")
            )
        )
        latest_ticks_df = lookup(
            ticks_df,
            max_timestamps_df,
            max_timestamps_df.columns,
            spread_by="tick_id",
            how="left_semi",
        )
        with VersionedOutput(self.root / "quotes").publish() as version_dir:
            write_parquet(
                aggregate_copies(latest_ticks_df).drop("copies"),
                version_dir / "contenders",
            )
            candidates_df = read_parquet(version_dir / "contenders", DAILY_TICKS_SCHEMA)
            write_parquet(
                latest(candidates_df, ["symbol"], ["tick_id"]), version_dir / "current"
            )

    def read(self) -> DataFrame:
        quotes_df = self._stored("current")
        max_event_time = quotes_df.agg(F.max("timestamp_utc")).scalar()
        return quotes_df.select(
            "symbol",
            *QUOTE_COLUMNS,
            millis_between("timestamp_utc", max_event_time).alias("lag_ms"),
        )


@dataclass(frozen=True)
class SpreadAlerts(StreamJob):
    """Alert on crossed quotes or wide spreads per symbol, using sliding windows with a one-minute slide."""

    limits: QuoteLimits = DEFAULT_LIMITS
    window_minutes: int = 5

    @property
    def _table(self) -> RevisedTable:
        return RevisedTable(
            self.root / "alerts",
            f"{_WINDOW_COUNTS_SCHEMA}, severity string",
            "window_start",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spread_col = spread()
        # Pre-aggregate by minute so that only the aggregates are replicated across overlapping windows.
        minute_counts_df = (
            batch_df.filter(
                isnotnull("timestamp_utc") & is_finite("bid") & is_finite("ask")
            )
            .groupBy("symbol", period_start("timestamp_utc", MINUTE).alias("minute"))
            .agg(
                count("*").alias("ticks"),
                count_if(spread_col < 0).alias("crossed"),
                count_if(spread_col > self.limits.elevated_spread).alias("wide"),
                F.max(spread_col).alias("max_spread"),
            )
        )
        window_start = window(
            "minute", f"{self.window_minutes} minutes", "1 minute"
        ).start
        windowed_df = minute_counts_df.withColumn(
            "window_start", window_start
        ).withColumn("date", utc_date("window_start"))
        counts_log = BatchLog(
            self.root / "window_counts",
            _WINDOW_COUNTS_SCHEMA,
            ("symbol", "window_start"),
        )
        alerts_view = PeriodView(
            counts_log,
            "window_start",
            self._table,
            lambda counts_df, _: self._alerts(counts_df),
        )
        alerts_view.update(materialize(self._add_up(windowed_df)), batch_id)

    def _alerts(self, counts_df: DataFrame) -> DataFrame:
        """Build alerts from window counts. Counts never decrease, so alerts are never retracted."""
        is_error = (col("crossed") > 0) | (col("max_spread") > self.limits.max_spread)
        alerts_df = self._add_up(counts_df).filter("crossed > 0 OR wide > 0")
        return alerts_df.withColumn(
            "severity", when(is_error, "error").otherwise("warn")
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(col_name).alias(col_name) for col_name in ("ticks", "crossed", "wide")
        )
        return counts_df.groupBy(*DAY_KEY, "window_start").agg(
            *sum_exprs, F.max("max_spread").alias("max_spread")
        )

    def read(self) -> DataFrame:
        return self._table.read()
