"""DuckDB SQL queries that compute the expected final state of each streaming job."""

from tickledger.plans.inputs_sql import (
    DAY_VALIDATION_CTE,
    SECOND_BARS_CTE,
    CURRENT_MANIFEST_CTE,
    DEDUPED_TICKS_CTE,
    QUOTE_COLUMNS,
    VALID_TICKS_CTE,
)
from tickledger.plans.signals_sql import SECONDS_TO_EVENTS

STREAM_DEDUPE_TICKS = (
    f"WITH {DEDUPED_TICKS_CTE} SELECT symbol, date, {QUOTE_COLUMNS} FROM kept"
)

STREAM_SECOND_BARS = (
    f"WITH {SECOND_BARS_CTE} SELECT * EXCLUDE (date, last_bid, last_ask) FROM bars"
)

STREAM_MARKET_EVENTS = SECONDS_TO_EVENTS

STREAM_DAY_VALIDATION = f"""
WITH {DAY_VALIDATION_CTE}
SELECT symbol, date, rows, dropped_dupes, dup_ts_count, missing_hours, status FROM assessed WHERE rows > 0
"""

STREAM_LATEST_QUOTES = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, {QUOTE_COLUMNS}, (epoch_us(max(timestamp_utc) OVER ()) - epoch_us(timestamp_utc)) // 1000 AS lag_ms
FROM valid QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp_utc DESC, tick_id DESC) = 1
"""

STREAM_SPREAD_ALERTS = """
WITH windows AS (
    SELECT symbol, ask - bid AS spread,
           date_trunc('minute', timestamp_utc) - to_minutes(unnest(range(5))) AS window_start
    FROM daily_ticks WHERE timestamp_utc IS NOT NULL AND isfinite(bid) AND isfinite(ask)
)
SELECT symbol, window_start, count(*) AS ticks, count(*) FILTER (spread < 0) AS crossed,
       count(*) FILTER (spread > 5e-3) AS wide, max(spread) AS max_spread,
       if(crossed > 0 OR max_spread > 2e-2, 'error', 'warn') AS severity
FROM windows GROUP BY symbol, window_start HAVING crossed + wide > 0
"""

STREAM_MANIFEST_UPSERT = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT symbol, date, run_id, ticks AS rows, missing_hours, status, warnings, versions FROM current
"""
