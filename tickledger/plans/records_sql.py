"""DuckDB reference SQL for the run history queries."""

from tickledger.plans.inputs_sql import CURRENT_MANIFEST_CTE, parse_integer_sql

_MANIFEST_VALUE_COLUMNS = (
    "rows,min_ts,max_ts,missing_hours,dup_ts_count,dropped_dupes,is_weekend,is_us_holiday,is_expected_data,"
    "status,warnings"
)

UPSERT_MANIFEST = f"WITH {CURRENT_MANIFEST_CTE} SELECT symbol, date, run_id, {_MANIFEST_VALUE_COLUMNS} FROM current"

UPSERT_REPORT = """
SELECT symbol, date, issue, run_id, detail, severity FROM report_history
QUALIFY row_number() OVER (PARTITION BY symbol, date, issue ORDER BY run_id DESC, line_id DESC) = 1
"""

REPLACE_REPORT_DAYS = """
WITH last_runs AS (
    SELECT symbol, date, max(run_id) AS run_id
    FROM (FROM manifest_history UNION ALL BY NAME FROM report_history) GROUP BY ALL
), lines AS (
    SELECT *, min(run_id) OVER (PARTITION BY symbol, date, issue) AS first_run_id FROM report_history
)
SELECT symbol, date, issue, run_id, first_run_id, detail, severity
FROM lines JOIN last_runs USING (symbol, date, run_id)
QUALIFY row_number() OVER (PARTITION BY symbol, date, issue ORDER BY line_id DESC) = 1
"""

EXPORT_AUDIT_CSV = rf"""
WITH {CURRENT_MANIFEST_CTE}, symbols AS (
    SELECT symbol FROM manifest_history UNION SELECT symbol FROM report_history
), lines AS (
    SELECT symbol, 'manifest' AS kind, row_number() OVER (PARTITION BY symbol ORDER BY date) AS record_no,
           [date::VARCHAR, {_MANIFEST_VALUE_COLUMNS}] AS cells
    FROM current
    UNION ALL
    SELECT symbol, 'report', row_number() OVER (PARTITION BY symbol ORDER BY date, issue),
           [date::VARCHAR, issue, detail, severity]
    FROM ({UPSERT_REPORT})
    UNION ALL SELECT symbol, 'manifest', 0, string_split('date,{_MANIFEST_VALUE_COLUMNS}', ',') FROM symbols
    UNION ALL SELECT symbol, 'report', 0, ['date', 'issue', 'detail', 'severity'] FROM symbols
)
SELECT symbol, kind, record_no, array_to_string([
    if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, '')) FOR cell IN cells
], ',') AS record
FROM lines
"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\+00:00$"
    return f"try_cast(regexp_extract(trim({column}, ' '), '{pattern}') AS TIMESTAMPTZ) AS {column}"


def _parse_boolean_sql(column: str) -> str:
    return f"CASE lower(trim({column}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS {column}"


def _json_array_length_sql(column: str, element_types: str) -> str:
    is_valid_array = f"json_type({column}) = 'ARRAY' AND list_has_all([{element_types}], json_type({column}, '$[*]'))"
    return f"try(if({is_valid_array}, json_array_length({column})::INT, NULL))"


PARSE_MANIFEST_CELLS = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT entry_id, symbol, date, ticks AS rows, {_parse_timestamp_sql("min_ts")}, {_parse_timestamp_sql("max_ts")},
       {_json_array_length_sql("missing_hours", "'BIGINT', 'UBIGINT'")} AS missing_count,
       {parse_integer_sql("dup_ts_count")} AS dup_ts_count, {parse_integer_sql("dropped_dupes")} AS dropped_dupes,
       {_parse_boolean_sql("is_weekend")}, {_parse_boolean_sql("is_us_holiday")}, {_parse_boolean_sql("is_expected_data")},
       nullif(regexp_extract(lower(trim(status, ' ')), '^(ok|warn|error)$'), '') AS status,
       {_json_array_length_sql("warnings", "'VARCHAR'")} AS warning_count
FROM entries
"""

STATUS_SUMMARY = f"""
WITH {CURRENT_MANIFEST_CTE}, totals AS (
    SELECT symbol, count(*) AS days, count(*) FILTER (status = 'ok') AS ok_days,
           count(*) FILTER (status = 'warn') AS warn_days, count(*) FILTER (status = 'error') AS error_days,
           days - ok_days - warn_days - error_days AS other_days, sum(ticks)::BIGINT AS total_ticks,
           min(date) AS first_date, max(date) AS last_date
    FROM current GROUP BY ROLLUP (symbol)
)
SELECT * EXCLUDE (first_date, last_date), (
    SELECT count(DISTINCT (r.symbol, r.date, r.issue)) FROM report_history r SEMI JOIN current USING (symbol)
    WHERE r.symbol = coalesce(totals.symbol, r.symbol)
) AS issue_rows, first_date, last_date
FROM totals
"""

DAYS_NEEDING_ATTENTION = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT symbol, date, ticks AS rows, missing_hours, status, warnings, runs
FROM current WHERE status IS DISTINCT FROM 'ok'
"""

MANIFEST_OVERVIEW = f"""
WITH {CURRENT_MANIFEST_CTE}, spine AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM current GROUP BY symbol
)
SELECT symbol, date, entry_id IS NOT NULL AS in_manifest, coalesce(ticks, 0) AS rows,
       missing_hours, dup_ts_count, is_weekend, is_us_holiday, status
FROM spine LEFT JOIN current USING (symbol, date)
"""

RERUN_CHANGES = f"""
WITH {CURRENT_MANIFEST_CTE}, runs AS (
    SELECT *, list_position(['ok', 'warn', 'error'], status) AS badness FROM entries
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol, date, run_id)
)
SELECT symbol, date, run_id, lag(run_id) OVER w AS previous_run_id, lag(status) OVER w AS old_status,
       status AS new_status,
       CASE sign(badness - lag(badness) OVER w) WHEN -1 THEN 'improved' WHEN 1 THEN 'worsened' WHEN 0 THEN 'same'
            ELSE 'unknown' END AS outcome,
       ticks - lag(ticks) OVER w AS rows_change
FROM runs WINDOW w AS (PARTITION BY symbol, date ORDER BY run_id) QUALIFY previous_run_id IS NOT NULL
"""

COVERAGE_ROLLUP = f"""
WITH {CURRENT_MANIFEST_CTE}, days AS (
    SELECT *, year(date)::INT AS year, month(date)::INT AS month,
           isodow(date) <= 5 AND holiday_name IS NULL AS trades
    FROM current LEFT JOIN holiday_dates USING (date)
)
SELECT symbol, year, month, count(*) AS days, count(*) FILTER (trades) AS trading_days,
       count(*) FILTER (trades AND status = 'ok') AS good_days, good_days / nullif(trading_days, 0) AS good_share,
       sum(ticks)::BIGINT AS ticks
FROM days GROUP BY ROLLUP (symbol, year, month)
"""

LIST_DAILY_FILES = r"""
SELECT file_name[1:6] AS symbol, try_cast(file_name[8:17] AS DATE) AS date, file_name, size_bytes, modified_at,
       date >= DATE '2025-11-05' AS is_extension
FROM stored_files
WHERE is_file AND regexp_full_match(file_name, '[A-Z]{6}_\d{4}-\d\d-\d\d_ticks_utc\.parquet') AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listing_id DESC) = 1
"""

MANIFEST_FOR_FILES = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT symbol, count(file_name) AS file_days,
       coalesce(sum(ticks) FILTER (file_name IS NOT NULL), 0)::BIGINT AS expected_rows,
       count(*) FILTER (entry_id IS NULL) AS unlisted_files,
       count(*) FILTER (file_name IS NULL AND ticks > 0) AS lost_days,
       coalesce(sum(ticks) FILTER (file_name IS NULL AND ticks > 0), 0)::BIGINT AS lost_rows
FROM current FULL JOIN ({LIST_DAILY_FILES}) USING (symbol, date) GROUP BY symbol
"""
