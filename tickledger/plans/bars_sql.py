"""DuckDB SQL reference implementations of the resampling queries."""

from tickledger.plans.inputs_sql import (
    SECOND_BARS_CTE,
    OHLC_AGGREGATES,
    TICK_ORDER_BY,
    BAR_CHANGES_CTE,
    VALID_TICKS_CTE,
)

TICKS_TO_SECONDS = f"WITH {SECOND_BARS_CTE} SELECT * EXCLUDE (date) FROM bars"

RUN_TICK_STAGES = f"""
WITH {BAR_CHANGES_CTE}, raw AS (SELECT symbol, date, count(*) AS raw_ticks FROM daily_ticks GROUP BY ALL)
SELECT symbol, date, raw_ticks, coalesce(sum(ticks), 0)::BIGINT AS valid_ticks, count(ts_second) AS bars,
       count(*) FILTER (abs(change) > 5e-4) AS price_jumps, count(*) FILTER (pause > 300) AS feed_gaps,
       count(*) FILTER (max_spread > 5e-3) AS wide_spreads
FROM raw LEFT JOIN steps USING (symbol, date) GROUP BY ALL
"""

ROLLUP_BARS = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, width_seconds, time_bucket(to_seconds(width_seconds), timestamp_utc) AS bar_start,
       count(*) AS ticks, {OHLC_AGGREGATES}, avg(spread) AS mean_spread, sum(bid_volume + ask_volume) AS volume
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds FROM valid) GROUP BY ALL
"""

TRADING_DAY_BARS = f"""
WITH {VALID_TICKS_CTE}, days AS (
    SELECT symbol, (timezone('America/New_York', timestamp_utc) + INTERVAL 7 HOUR)::DATE AS trading_date,
           count(*) AS ticks, {OHLC_AGGREGATES}
    FROM valid GROUP BY ALL
)
SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS price_change FROM days
"""

VOLUME_BARS = f"""
WITH {VALID_TICKS_CTE}, sized AS (SELECT *, round((bid_volume + ask_volume) * 100)::BIGINT AS size FROM valid)
SELECT symbol, bar_no, min(timestamp_utc) AS bar_start, max(timestamp_utc) AS bar_end, count(*) AS ticks,
       sum(size)::BIGINT AS lots, {OHLC_AGGREGATES}
FROM (SELECT *, ((sum(size) OVER (PARTITION BY symbol {TICK_ORDER_BY}) - size) // 20000)::BIGINT AS bar_no FROM sized)
GROUP BY ALL
"""

FILLED_SECOND_GRID = f"""
WITH {BAR_CHANGES_CTE}, grid AS (
    SELECT DISTINCT symbol, last_second, ts_second + to_seconds(unnest(range(11))) AS ts_second FROM steps
)
SELECT g.symbol, g.ts_second, last_bid AS bid, last_ask AS ask,
       (epoch(g.ts_second) - epoch(b.ts_second))::INT AS age_seconds, if(age_seconds = 0, b.ticks, 0) AS ticks
FROM grid g ASOF JOIN bars b ON g.symbol = b.symbol AND g.ts_second >= b.ts_second
WHERE g.ts_second <= last_second
"""

_PREVAILING_QUOTES = f"""{VALID_TICKS_CTE}, standing AS (
    FROM valid QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, timestamp_utc)
)"""

ASOF_QUOTES = f"""
WITH {_PREVAILING_QUOTES}, grid AS (
    SELECT symbol,
           unnest(generate_series(min(date)::TIMESTAMPTZ, max(timestamp_utc), INTERVAL 15 MINUTE)) AS snapshot_ts
    FROM valid GROUP BY symbol
)
SELECT g.symbol, snapshot_ts, timestamp_utc AS quote_ts, bid, ask,
       (epoch_us(snapshot_ts) - epoch_us(timestamp_utc)) // 1000 AS age_ms
FROM grid g ASOF JOIN standing s ON g.symbol = s.symbol AND snapshot_ts >= timestamp_utc
"""

TIME_WEIGHTED_QUOTES = f"""
WITH {_PREVAILING_QUOTES}, spans AS (
    SELECT *, least(lead(timestamp_utc) OVER (PARTITION BY symbol {TICK_ORDER_BY}), timestamp_utc + INTERVAL 60 SECOND)
                  AS ends
    FROM standing
), parts AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(timestamp_utc, hour_start))
                  AS micros
    FROM (SELECT *, date_trunc('hour', timestamp_utc) + to_hours(unnest([0, 1])) AS hour_start FROM spans)
)
SELECT symbol, hour_start, sum(micros) / 1e6 AS covered_seconds, weighted_avg(mid, micros) AS mean_mid,
       weighted_avg(spread, micros) AS mean_spread
FROM parts WHERE micros > 0 GROUP BY ALL
"""
