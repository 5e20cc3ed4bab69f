"""DuckDB SQL reference implementations of the ingest queries that do not require decompression."""

from tickledger.plans.inputs_sql import REQUESTED_DAYS_CTE

FEED_PATH = "printf('%s/%04d/%02d/%02d/%02dh_ticks.bi5', symbol, year(date), month(date) - 1, day(date), hour)"

HOUR_GRID = f"""
WITH {REQUESTED_DAYS_CTE}
SELECT *, date::TIMESTAMPTZ + to_hours(hour) AS hour_start, {FEED_PATH} AS path
FROM (SELECT symbol, date, unnest(range(24))::INT AS hour FROM requested)
"""

LANDING_DELAYS = """
WITH hours AS (
    SELECT symbol, date, count(*) AS tries,
           (floor(epoch(min(fetched_at) FILTER (octet_length(content) > 0))) - epoch(date) - (hour + 1) * 3600)::BIGINT
               AS delay
    FROM hour_blobs GROUP BY symbol, date, hour
)
SELECT symbol, date, sum(tries)::BIGINT AS downloads, count(delay) AS hours_landed,
       count(*) FILTER (delay > 3600) AS hours_late, median(delay) AS median_delay_seconds,
       max(delay) AS max_delay_seconds
FROM hours GROUP BY ALL
"""

NORMALIZE_UTC = r"""
WITH cells AS (
    SELECT legacy_row_id, symbol, trim(timestamp_text, ' ') AS text,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?' AS clock,
           CASE WHEN regexp_full_match(text, '\d{18,19}') THEN 'epoch'
                WHEN regexp_full_match(text, clock) THEN 'naive'
                WHEN regexp_full_match(text, clock || '(Z|[+-]\d\d:\d\d)') THEN 'zoned' END AS shape,
           CASE WHEN shape = 'epoch' THEN make_timestamptz(try_cast(text AS BIGINT) // 1000)
                WHEN shape IS NOT NULL THEN try_cast(text AS TIMESTAMPTZ) END AS timestamp_utc
    FROM legacy_ticks
)
SELECT legacy_row_id, symbol, if(timestamp_utc IS NULL, 'invalid', shape) AS form, timestamp_utc,
       timestamp_utc::DATE AS date
FROM cells
"""

CONFORM_SCHEMA = r"""
WITH cells AS (
    SELECT *, lower(trim(bid, ' ')) AS b, lower(trim(ask, ' ')) AS a,
           '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf)' AS number,
           regexp_full_match(b, number) AS b_fits, regexp_full_match(a, number) AS a_fits
    FROM legacy_ticks
)
SELECT legacy_row_id, symbol, if(b_fits, try_cast(b AS DOUBLE), NULL) AS bid,
       if(a_fits, try_cast(a AS DOUBLE), NULL) AS ask,
       nullif(bid_volume::DOUBLE, 'nan') AS bid_volume, nullif(ask_volume::DOUBLE, 'nan') AS ask_volume,
       concat_ws(',', if(NOT b_fits AND b NOT IN ('', 'nan'), 'bid', NULL),
                      if(NOT a_fits AND a NOT IN ('', 'nan'), 'ask', NULL)) AS failed_columns
FROM cells
"""
