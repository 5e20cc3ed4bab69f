"""DuckDB reference SQL for the data quality queries."""

from tickledger.plans.inputs_sql import (
    DAY_VALIDATION_CTE,
    COVERAGE_CTE,
    CURRENT_MANIFEST_CTE,
    TICK_ORDER_BY,
    DEDUPED_TICKS_CTE,
    QUOTE_COLUMNS,
    QUOTE_COLUMNS_NAN_AS_NULL,
    VALID_TICKS_CTE,
)

DEDUPE_TICKS = f"""
WITH {DEDUPED_TICKS_CTE}
SELECT tick_id, symbol, date,
       row_number() OVER (PARTITION BY symbol, date ORDER BY timestamp_utc NULLS LAST, tick_id) AS position,
       {QUOTE_COLUMNS}, copies
FROM kept
"""

QUARANTINE_TICKS = f"""
WITH ticks AS (SELECT tick_id, symbol, date, {QUOTE_COLUMNS_NAN_AS_NULL} FROM daily_ticks)
SELECT tick_id, symbol, date, concat_ws(',',
    CASE WHEN timestamp_utc IS NULL THEN 'null_timestamp' END,
    CASE WHEN timestamp_utc::DATE <> date THEN 'timestamps_outside_day' END,
    CASE WHEN (isfinite(bid) AND isfinite(ask)) IS NOT TRUE THEN 'bad_values' END,
    CASE WHEN bid > ask THEN 'bid_gt_ask' END,
    CASE WHEN (isfinite(bid_volume) AND isfinite(ask_volume)) IS NOT TRUE THEN 'bad_volume_values' END,
    CASE WHEN bid_volume < 0 OR ask_volume < 0 THEN 'negative_volume' END,
    CASE WHEN nullif(ask - bid, 'nan') > 2e-2 THEN 'spread_too_large' END,
    CASE WHEN bid < 0.5 OR ask > 2.5 THEN 'price_out_of_bounds' END,
    CASE WHEN tick_id > min(tick_id) OVER (PARTITION BY symbol, date, {QUOTE_COLUMNS}) THEN 'duplicate' END
) AS reasons
FROM ticks QUALIFY reasons <> ''
"""

TICK_SPREAD = """
SELECT tick_id, symbol, timestamp_utc, nullif(ask - bid, 'nan') AS spread, spread * 1e4 AS spread_pips,
       CASE WHEN spread IS NULL THEN 'unknown' WHEN spread < 0 THEN 'crossed' WHEN spread > 2e-2 THEN 'too_large'
            WHEN spread > 5e-3 THEN 'elevated' ELSE 'normal' END AS band
FROM daily_ticks
"""

ARRIVAL_ORDER_CHECK = """
WITH arrivals AS (
    SELECT *, lag(timestamp_utc IGNORE NULLS) OVER w AS previous, max(timestamp_utc) OVER w AS newest
    FROM daily_ticks WINDOW w AS (PARTITION BY symbol, date ORDER BY tick_id)
)
SELECT symbol, date, count(*) AS rows, count(*) - count(timestamp_utc) AS null_timestamps,
       count(*) FILTER (timestamp_utc < previous) AS backward_steps,
       count(*) FILTER (timestamp_utc < newest) AS late_rows,
       coalesce(max((epoch_us(newest) - epoch_us(timestamp_utc)) // 1000), 0) AS max_late_ms,
       backward_steps + null_timestamps = 0 AS is_sorted
FROM arrivals GROUP BY symbol, date
"""

DAY_MANIFEST = f"WITH {DAY_VALIDATION_CTE} SELECT * FROM assessed"

MANIFEST_FILES_ONLY = f"WITH {DAY_VALIDATION_CTE} SELECT symbol, date, rows, warnings FROM assessed WHERE rows > 0"

MANIFEST_DRIFT = f"""
WITH {DAY_VALIDATION_CTE}, {CURRENT_MANIFEST_CTE}
SELECT symbol, date, concat_ws(',',
           if(a.rows <> c.ticks, 'rows', NULL),
           if(replace(a.missing_hours, ' ', '') = replace(c.missing_hours, ' ', ''), NULL, 'missing_hours'),
           if(a.status = c.status, NULL, 'status')
       ) AS differ,
       a.rows, c.ticks AS listed_rows, a.missing_hours, c.missing_hours AS listed_missing_hours,
       a.status, c.status AS listed_status
FROM assessed a JOIN current c USING (symbol, date) WHERE differ <> ''
"""

VALIDATION_REPORT = f"""
WITH {DAY_VALIDATION_CTE}
SELECT symbol, date, issue, severity, arg_max(n, place) AS n FROM issues GROUP BY ALL
"""

COMPLETENESS_ISSUES = f"""
WITH {DAY_VALIDATION_CTE}
SELECT symbol, date, issue,
       if(place = 1, '0 rows on expected-data day (weekend=False, holiday=False)',
          n || ' hours missing: ' || missing_hours) AS detail,
       severity
FROM issues JOIN assessed USING (symbol, date) WHERE place <= 2
"""

TIMESTAMP_ISSUES = f"""
WITH {DAY_VALIDATION_CTE}, texts AS (
    SELECT symbol, date, printf('[%s 00:00:00+00:00, %s 00:00:00+00:00)', date, date + 1) AS span,
           replace(strftime(min_ts, 'min=%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS earliest,
           replace(strftime(max_ts, 'max=%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS latest
    FROM assessed
)
SELECT symbol, date, issue,
       CASE place WHEN 3 THEN earliest || ', ' || latest || ', expected ' || span
                  WHEN 4 THEN n || ' rows outside ' || span
                  WHEN 5 THEN 'timestamp_utc is not non-decreasing' ELSE 'dup_ts_count=' || n END AS detail,
       severity
FROM issues JOIN texts USING (symbol, date) WHERE place BETWEEN 3 AND 6
"""

QUOTE_ISSUES = f"""
WITH {DAY_VALIDATION_CTE}
SELECT symbol, date, issue, column_name,
       n || CASE issue WHEN 'bad_values' THEN ' NaN/inf in column ''' || column_name || ''''
                       WHEN 'bad_volume_values' THEN ' NaN/inf in ''' || column_name || ''''
                       WHEN 'negative_volume' THEN ' rows with negative ''' || column_name || ''''
                       WHEN 'bid_gt_ask' THEN ' rows where bid > ask'
                       WHEN 'spread_too_large' THEN ' rows with spread > 0.02 (200 pips)'
                       WHEN 'spread_elevated' THEN ' rows with spread > 0.005 (50 pips)'
                       ELSE ' rows outside [0.5, 2.5]' END AS detail,
       severity
FROM issues WHERE place >= 7
"""

_GAPS_CTE = f"""{COVERAGE_CTE}, gaps AS (
    SELECT symbol, date, date::TIMESTAMPTZ + to_hours(unnest(unexcused)) AS hour_start FROM coverage
)"""

OUTAGE_SPANS = f"""
WITH {_GAPS_CTE}
SELECT symbol, min(hour_start) AS span_start, max(hour_start) + INTERVAL 1 HOUR AS span_end, count(*) AS hours
FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY symbol ORDER BY hour_start)) AS run FROM gaps)
GROUP BY symbol, run
"""

FEED_WIDE_OUTAGES = f"""
WITH {_GAPS_CTE}
SELECT hour_start, symbols_covered, count(*) AS symbols_missing, count(*) / symbols_covered AS missing_share
FROM gaps JOIN (SELECT date, count(*) AS symbols_covered FROM spine GROUP BY date) USING (date)
GROUP BY hour_start, symbols_covered HAVING count(*) >= 2 AND count(*) * 2 >= symbols_covered
"""

THIN_DAYS = f"""
WITH {DEDUPED_TICKS_CTE}, days AS (
    SELECT symbol, date, count(*) AS ticks FROM kept ANTI JOIN holiday_dates USING (date)
    WHERE isodow(date) <= 5 GROUP BY ALL
), compared AS (
    SELECT *, if(count(*) OVER w >= 3, median(ticks) OVER w, NULL) AS baseline
    FROM days WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, date, ticks AS rows, baseline, ticks / baseline AS ratio, coalesce(ratio < 0.5, false) AS is_thin
FROM compared
"""

STALE_QUOTE_RUNS = f"""
WITH {VALID_TICKS_CTE}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol {TICK_ORDER_BY})
              - row_number() OVER (PARTITION BY symbol, bid, ask {TICK_ORDER_BY}) AS run
    FROM valid
)
SELECT first(tick_id {TICK_ORDER_BY}) AS first_tick_id, symbol, min(timestamp_utc) AS run_start,
       max(timestamp_utc) AS run_end, count(*) AS ticks, bid, ask
FROM runs GROUP BY symbol, bid, ask, run HAVING ticks >= 5 AND run_end >= run_start + INTERVAL 60 SECOND
"""

PRICE_SPIKES = f"""
WITH {VALID_TICKS_CTE}, compared AS (
    SELECT *, list_sort(list(mid) OVER w) AS around FROM valid
    WINDOW w AS (PARTITION BY symbol, date {TICK_ORDER_BY} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT tick_id, symbol, timestamp_utc, mid,
       (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS local_median,
       mid - local_median AS deviation
FROM compared WHERE len(around) >= 4 AND abs(deviation) > 5e-3
"""
