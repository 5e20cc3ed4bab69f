"""DuckDB reference SQL for the repair queries that do not require decompression."""

from tickledger.plans import archives_sql, ingest_sql
from tickledger.plans.inputs_sql import ARCHIVED_TICKS_CTE, COVERAGE_CTE, QUOTE_COLUMNS

BACKFILL_MISSING_HOURS = f"""
WITH {COVERAGE_CTE}, {ARCHIVED_TICKS_CTE}, firsts AS (
    SELECT min(archive_row_id) AS archive_row_id, symbol, date, hour(timestamp_utc)::INT AS hour
    FROM archived GROUP BY symbol, date, {QUOTE_COLUMNS}
)
SELECT archive_row_id, symbol, date, hour, {QUOTE_COLUMNS}
FROM firsts JOIN tickless USING (symbol, date, hour) JOIN archive_ticks USING (archive_row_id, symbol)
"""

IMPORT_LEGACY_TICKS = f"""
SELECT symbol, date, count(*) AS source_rows, count(*) FILTER (is_rejected) AS rejected_rows,
       0::BIGINT AS skipped_rows,
       source_rows - rejected_rows - count(DISTINCT ({QUOTE_COLUMNS})) FILTER (NOT is_rejected) AS duplicate_rows,
       count(DISTINCT ({QUOTE_COLUMNS})) FILTER (NOT is_rejected) AS stored_rows
FROM (
    SELECT *, date IS NULL OR failed_columns <> '' AS is_rejected
    FROM ({ingest_sql.NORMALIZE_UTC}) JOIN ({ingest_sql.CONFORM_SCHEMA}) USING (legacy_row_id, symbol)
)
GROUP BY symbol, date
"""

REPAIR_SWAPPED_VOLUMES = f"""
SELECT a.symbol, row_number() OVER (PARTITION BY a.symbol ORDER BY archive_row_id) AS position,
       is_swapped IS TRUE AS was_swapped, timestamp_utc, bid, ask,
       if(is_swapped, a.ask_volume, a.bid_volume) AS bid_volume,
       if(is_swapped, a.bid_volume, a.ask_volume) AS ask_volume
FROM archive_ticks a LEFT JOIN ({archives_sql.VOLUME_SWAP_AUDIT}) s
ON a.symbol = s.symbol AND a.timestamp_utc::DATE = s.date
"""
