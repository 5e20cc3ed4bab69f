"""Common table expressions for the DuckDB statements of the queries.

The statements are written for clarity, not speed, and share no code with the operators, so that tests can hold
each against the other. They expect the input tables as views, and the time zone set to UTC.
"""

QUOTE_COLUMNS = "timestamp_utc, bid, ask, bid_volume, ask_volume"
QUOTE_COLUMNS_NAN_AS_NULL = """timestamp_utc, nullif(bid, 'nan') AS bid, nullif(ask, 'nan') AS ask,
    nullif(bid_volume, 'nan') AS bid_volume, nullif(ask_volume, 'nan') AS ask_volume"""

CALENDAR_CTE = """calendar AS (
    SELECT date, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
           (isodow(date) - 1)::INT AS day_of_week, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
           holiday_name IS NOT NULL AS is_us_holiday, coalesce(holiday_name, '') AS us_holiday_name,
           isodow(date) <= 5 AS is_expected_data
    FROM (SELECT range::DATE AS date FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
    LEFT JOIN holiday_dates USING (date)
)"""

REQUESTED_DAYS_CTE = """requested AS (
    SELECT DISTINCT symbol, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM ingest_requests WHERE start_date <= end_date
)"""

DEDUPED_TICKS_CTE = f"""kept AS (
    SELECT symbol, date, {QUOTE_COLUMNS}, min(tick_id) AS tick_id, count(*) AS copies, nullif(ask - bid, 'nan') AS spread
    FROM (SELECT tick_id, symbol, date, {QUOTE_COLUMNS_NAN_AS_NULL} FROM daily_ticks) GROUP BY ALL
)"""

ARCHIVED_TICKS_CTE = f"""archived AS (
    SELECT archive_row_id, symbol, timestamp_utc::DATE AS date, {QUOTE_COLUMNS_NAN_AS_NULL} FROM archive_ticks
)"""

VALID_TICKS_CTE = f"""valid AS (
    SELECT symbol, date, {QUOTE_COLUMNS}, min(tick_id) AS tick_id, (bid + ask) / 2 AS mid, ask - bid AS spread,
           (round(bid * 1e5) + round(ask * 1e5))::BIGINT AS level,
           (round(ask * 1e5) - round(bid * 1e5))::BIGINT AS points
    FROM daily_ticks
    WHERE timestamp_utc::DATE = date AND bid BETWEEN 0.5 AND ask AND ask <= 2.5 AND ask - bid <= 2e-2
      AND isfinite(bid_volume) AND isfinite(ask_volume) AND bid_volume >= 0 AND ask_volume >= 0
    GROUP BY ALL
)"""

TICK_ORDER_BY = "ORDER BY timestamp_utc, tick_id"
OHLC_AGGREGATES = f"first(mid {TICK_ORDER_BY}) AS open, max(mid) AS high, min(mid) AS low, last(mid {TICK_ORDER_BY}) AS close"

SECOND_BARS_CTE = f"""{VALID_TICKS_CTE}, bars AS (
    SELECT symbol, date, date_trunc('second', timestamp_utc) AS ts_second, count(*) AS ticks, {OHLC_AGGREGATES},
           last(bid {TICK_ORDER_BY}) AS last_bid, last(ask {TICK_ORDER_BY}) AS last_ask, max(spread) AS max_spread,
           sum(bid_volume) AS bid_volume, sum(ask_volume) AS ask_volume
    FROM valid GROUP BY ALL
)"""

BAR_CHANGES_CTE = f"""{SECOND_BARS_CTE}, steps AS (
    SELECT *, close - lag(close) OVER w AS change, epoch(ts_second) - epoch(lag(ts_second) OVER w) AS pause,
           max(ts_second) OVER (PARTITION BY symbol) AS last_second
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts_second)
)"""

COVERAGE_CTE = f"""{CALENDAR_CTE}, spine AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_ticks GROUP BY symbol
), tickless AS (
    SELECT symbol, date, range::INT AS hour FROM (SELECT *, unnest(range(24)) AS range FROM spine)
    EXCEPT SELECT symbol, date, hour(timestamp_utc)::INT FROM daily_ticks WHERE timestamp_utc::DATE = date
), coverage AS (
    SELECT symbol, date, coalesce(hours, []) AS missing, is_weekend, is_us_holiday, is_expected_data,
           if(is_weekend OR is_us_holiday OR (day_of_week = 4 AND hours[1] >= 21), [], missing) AS unexcused
    FROM spine LEFT JOIN calendar USING (date)
    LEFT JOIN (SELECT symbol, date, list(hour ORDER BY hour) AS hours FROM tickless GROUP BY ALL) USING (symbol, date)
)"""

DAY_VALIDATION_CTE = f"""{DEDUPED_TICKS_CTE}, {COVERAGE_CTE}, totals AS (
    SELECT symbol, date, count(tick_id) AS rows, min(timestamp_utc) AS min_ts, max(timestamp_utc) AS max_ts,
           count(tick_id) - count(DISTINCT [timestamp_utc]) FILTER (tick_id IS NOT NULL) AS dup_ts_count,
           coalesce(sum(copies - 1), 0)::BIGINT AS dropped_dupes
    FROM spine LEFT JOIN kept USING (symbol, date) GROUP BY ALL
), faults AS (
    SELECT symbol, date, unnest([
        (3, 'ts_out_of_day', '', timestamp_utc::DATE <> date),
        (4, 'timestamps_outside_day', '', timestamp_utc::DATE <> date),
        (5, 'unsorted_timestamps', '', timestamp_utc IS NULL),
        (7, 'bad_values', 'bid', isfinite(bid) IS NOT TRUE),
        (8, 'bad_values', 'ask', isfinite(ask) IS NOT TRUE),
        (9, 'bid_gt_ask', '', bid > ask),
        (10, 'bad_volume_values', 'bid_volume', isfinite(bid_volume) IS NOT TRUE),
        (11, 'negative_volume', 'bid_volume', bid_volume < 0),
        (12, 'bad_volume_values', 'ask_volume', isfinite(ask_volume) IS NOT TRUE),
        (13, 'negative_volume', 'ask_volume', ask_volume < 0),
        (14, 'spread_too_large', '', spread > 2e-2),
        (15, 'spread_elevated', '', spread > 5e-3 AND widest <= 2e-2),
        (16, 'price_out_of_bounds', '', bid < 0.5 OR ask > 2.5)
    ]) AS fault
    FROM (SELECT *, max(spread) OVER (PARTITION BY symbol, date) AS widest FROM kept)
), issues AS (
    SELECT symbol, date, fault[1] AS place, fault[2] AS issue, fault[3] AS column_name, count(*) AS n,
           if(fault[2] = 'spread_elevated', 'warn', 'error') AS severity
    FROM faults WHERE fault[4] GROUP BY ALL
    UNION ALL
    SELECT symbol, date, 1, 'empty_expected_day', '', 1, 'error' FROM totals JOIN coverage USING (symbol, date)
    WHERE rows = 0 AND NOT is_weekend AND NOT is_us_holiday
    UNION ALL
    SELECT symbol, date, 2, 'missing_hours', '', len(unexcused), if(len(unexcused) > 6, 'error', 'warn')
    FROM coverage WHERE len(unexcused) > 0
    UNION ALL
    SELECT symbol, date, 6, 'high_dup_ts_count', '', dup_ts_count, 'warn' FROM totals WHERE dup_ts_count > 100
), assessed AS (
    SELECT symbol, date, rows, min_ts, max_ts, missing::VARCHAR AS missing_hours, dup_ts_count, dropped_dupes,
           is_weekend, is_us_holiday, is_expected_data, coalesce(worst, 'ok') AS status,
           '[' || coalesce(codes, '') || ']' AS warnings
    FROM totals JOIN coverage USING (symbol, date) LEFT JOIN (
        SELECT symbol, date, min(severity) AS worst, string_agg('"' || issue || '"', ', ' ORDER BY place) AS codes
        FROM issues GROUP BY ALL
    ) USING (symbol, date)
)"""


def parse_integer_sql(cell: str) -> str:
    """A text cell read as a plain decimal number without its fraction, or null."""
    return rf"try_cast(regexp_extract(trim({cell}, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)"


CURRENT_MANIFEST_CTE = f"""entries AS (
    SELECT *, coalesce({parse_integer_sql("rows")}, 0) AS ticks FROM manifest_history
), current AS (
    SELECT *, count(*) OVER day AS versions, count(DISTINCT run_id) OVER day AS runs
    FROM entries WINDOW day AS (PARTITION BY symbol, date)
    QUALIFY row_number() OVER (day ORDER BY run_id DESC, entry_id DESC) = 1
)"""
