"""DuckDB SQL reference implementations of the archive queries."""

from tickledger.plans.inputs_sql import (
    ARCHIVED_TICKS_CTE,
    DAY_VALIDATION_CTE,
    CURRENT_MANIFEST_CTE,
    DEDUPED_TICKS_CTE,
    QUOTE_COLUMNS,
)

_TIME_RANGE_AGGS = "min(timestamp_utc) AS min_ts, max(timestamp_utc) AS max_ts"
_INCOMING_FILTER = "date = DATE '2025-10-30' OR date >= DATE '2025-11-05'"

REBUILD_ARCHIVE = f"WITH {DAY_VALIDATION_CTE} SELECT * EXCLUDE (warnings) FROM assessed"

AUDIT_ONLY = f"""
WITH {DEDUPED_TICKS_CTE}, {ARCHIVED_TICKS_CTE}, counts AS (
    SELECT symbol, date, count(tick_id) AS daily_rows, count(archive_row_id) AS archive_rows,
           archive_rows - daily_rows AS difference
    FROM (FROM kept UNION ALL BY NAME FROM archived) GROUP BY symbol, date
)
SELECT *, sum(difference) OVER (PARTITION BY symbol) = 0 AS symbol_matches FROM counts
"""

COMPACT_DAILIES = f"""
SELECT symbol,
       symbol || strftime(min(date), '_ticks_utc_combined_%Y%m%d') || strftime(max(date), '_%Y%m%d.parquet')
           AS archive_name,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days, count(*) AS rows, {_TIME_RANGE_AGGS}
FROM daily_ticks GROUP BY symbol
"""

SPLIT_ARCHIVE = f"""
WITH {ARCHIVED_TICKS_CTE}
SELECT symbol, date, symbol || '_' || date || '_ticks_utc.parquet' AS file_name, count(*) AS rows, {_TIME_RANGE_AGGS}
FROM archived GROUP BY symbol, date
"""

SPLICE_ARCHIVE = f"""
WITH pieces AS (
    SELECT *, if(max(timestamp_utc) OVER (PARTITION BY symbol ORDER BY archive_row_id) >= '2025-10-31', 2, 0) AS piece
    FROM archive_ticks
    UNION ALL BY NAME
    SELECT *, if(date = DATE '2025-10-30', 1, 3) AS piece FROM daily_ticks WHERE {_INCOMING_FILTER}
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY piece, archive_row_id, date, tick_id) AS position,
       piece, {QUOTE_COLUMNS}
FROM pieces
"""

MERGE_ARCHIVE_DAILIES = f"""
WITH {DEDUPED_TICKS_CTE}, {ARCHIVED_TICKS_CTE}
SELECT symbol, date, 'daily' AS source, count(*) AS rows,
       (SELECT count(*) FROM archived a WHERE a.symbol = kept.symbol AND a.date = kept.date) AS replaced_rows, {_TIME_RANGE_AGGS}
FROM kept GROUP BY symbol, date
UNION ALL
SELECT symbol, date, 'archive', count(DISTINCT ({QUOTE_COLUMNS})), 0, {_TIME_RANGE_AGGS}
FROM archived ANTI JOIN kept USING (symbol, date) WHERE date IS NOT NULL GROUP BY symbol, date
"""

ARCHIVE_INVENTORY = f"""
WITH stored AS (
    SELECT *, lag(timestamp_utc IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY archive_row_id) AS previous
    FROM archive_ticks
)
SELECT symbol, count(*) AS rows, count(*) - count(timestamp_utc) AS null_timestamps, {_TIME_RANGE_AGGS},
       count(DISTINCT timestamp_utc::DATE) AS days, count(*) FILTER (timestamp_utc < previous) AS backward_steps,
       backward_steps + null_timestamps = 0 AS is_sorted
FROM stored GROUP BY symbol
"""

HEAD_TICKS = """
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY archive_row_id))::INT AS position
FROM archive_ticks QUALIFY position <= 12
"""

TAIL_TICKS = """
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY archive_row_id))::INT AS position
FROM (FROM archive_ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY archive_row_id DESC) <= 12)
"""

SPLICE_OVERLAP_AUDIT = f"""
WITH {DEDUPED_TICKS_CTE}, {ARCHIVED_TICKS_CTE}, marked AS (
    SELECT *, count(archive_row_id) OVER (PARTITION BY symbol, date) AS base_rows,
           count(archive_row_id) OVER (PARTITION BY symbol, {QUOTE_COLUMNS}) > 0 AS is_held
    FROM (FROM kept UNION ALL BY NAME FROM archived)
)
SELECT symbol, date, if(date = DATE '2025-10-30', 'gap', 'extension') AS piece, sum(copies)::BIGINT AS incoming_rows,
       base_rows, sum(if(is_held, copies, 0))::BIGINT AS doubled_rows, base_rows > 0 AS has_overlap
FROM marked WHERE tick_id IS NOT NULL AND ({_INCOMING_FILTER}) GROUP BY ALL
"""

RECONCILE_ARCHIVE_DAILIES = f"""
WITH {DEDUPED_TICKS_CTE}, {ARCHIVED_TICKS_CTE},
a AS (SELECT symbol, date, {QUOTE_COLUMNS} FROM archived WHERE date IS NOT NULL),
d AS (SELECT symbol, date, {QUOTE_COLUMNS} FROM kept WHERE timestamp_utc::DATE = date),
quotes AS (
    SELECT *, 'both' AS side FROM (FROM a INTERSECT FROM d)
    UNION ALL SELECT *, 'archive' FROM (FROM a EXCEPT FROM d)
    UNION ALL SELECT *, 'daily' FROM (FROM d EXCEPT FROM a)
)
SELECT symbol, date, count(*) FILTER (side = 'both') AS in_both, count(*) FILTER (side = 'archive') AS archive_only,
       count(*) FILTER (side = 'daily') AS daily_only, min(timestamp_utc) FILTER (side <> 'both') AS first_difference
FROM quotes SEMI JOIN a USING (symbol, date) SEMI JOIN d USING (symbol, date) GROUP BY ALL
"""

VOLUME_SWAP_AUDIT = f"""
WITH quotes AS (
    SELECT DISTINCT symbol, {QUOTE_COLUMNS} FROM archive_ticks
    WHERE isfinite(bid) AND isfinite(ask) AND isfinite(bid_volume) AND isfinite(ask_volume)
      AND bid_volume <> ask_volume
), paired AS (
    SELECT q.*, bool_or(q.bid_volume = d.bid_volume AND q.ask_volume = d.ask_volume) AS is_same,
           bool_or(q.bid_volume = d.ask_volume AND q.ask_volume = d.bid_volume) AS is_exchanged
    FROM quotes q JOIN daily_ticks d USING (symbol, timestamp_utc, bid, ask) GROUP BY ALL
)
SELECT symbol, timestamp_utc::DATE AS date, count(*) AS compared, count(*) FILTER (is_same) AS same_order,
       count(*) FILTER (is_exchanged) AS swapped, swapped > compared / 2 AS is_swapped
FROM paired GROUP BY symbol, date
"""

AUDIT_ARCHIVE_MANIFEST = f"""
WITH {CURRENT_MANIFEST_CTE}, {ARCHIVED_TICKS_CTE}, spine AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM archived GROUP BY symbol
)
SELECT symbol, date, count(archive_row_id) AS archive_rows, ticks AS manifest_rows,
       archive_rows - ticks AS difference,
       CASE sign(difference) WHEN 0 THEN 'match' WHEN -1 THEN 'short' WHEN 1 THEN 'surplus' ELSE 'unlisted' END
           AS verdict
FROM spine LEFT JOIN archived USING (symbol, date) LEFT JOIN current USING (symbol, date)
GROUP BY symbol, date, ticks
"""
