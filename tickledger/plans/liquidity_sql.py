"""DuckDB reference SQL for the liquidity queries that have an exact result."""

from tickledger.plans.inputs_sql import CALENDAR_CTE, TICK_ORDER_BY, VALID_TICKS_CTE

INTRADAY_PROFILE = f"""
WITH {VALID_TICKS_CTE}, cells AS (
    SELECT symbol, (isodow(date) - 1)::INT AS day_of_week, hour(timestamp_utc)::INT AS hour, count(*) AS ticks,
           count(DISTINCT date) AS days, count(*) / count(DISTINCT date) AS ticks_per_day,
           avg(spread) * 1e4 AS mean_spread_pips, max(spread) * 1e4 AS max_spread_pips,
           avg(bid_volume + ask_volume) AS mean_volume
    FROM valid GROUP BY ALL
)
SELECT *, ticks / sum(ticks) OVER (PARTITION BY symbol) AS tick_share FROM cells
"""

DAY_TYPE_LIQUIDITY = f"""
WITH {VALID_TICKS_CTE}, {CALENDAR_CTE}, kinds AS (
    SELECT symbol,
           CASE WHEN year IS NULL THEN 'unknown' WHEN is_weekend THEN 'weekend' WHEN is_us_holiday THEN 'holiday'
                ELSE 'ordinary' END AS day_type,
           count(DISTINCT date) AS days, count(DISTINCT date_trunc('hour', timestamp_utc)) AS active_hours,
           count(*) AS ticks, ticks / active_hours AS ticks_per_hour, avg(spread) * 1e4 AS mean_spread_pips
    FROM valid LEFT JOIN calendar USING (date) GROUP BY symbol, day_type
)
SELECT k.*, k.ticks_per_hour / o.ticks_per_hour AS relative_activity
FROM kinds k LEFT JOIN kinds o ON k.symbol = o.symbol AND o.day_type = 'ordinary'
"""

ACTIVITY_SESSIONS = f"""
WITH {VALID_TICKS_CTE}, marked AS (
    SELECT *, timestamp_utc < lag(timestamp_utc) OVER (PARTITION BY symbol {TICK_ORDER_BY}) + INTERVAL 30 SECOND AS goes_on
    FROM valid
)
SELECT symbol, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end, count(*) AS ticks,
       last(mid {TICK_ORDER_BY}) - first(mid {TICK_ORDER_BY}) AS price_change, max(mid) - min(mid) AS price_range
FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY symbol {TICK_ORDER_BY}) AS burst FROM marked)
GROUP BY symbol, burst
"""

APPROX_SPREAD_QUANTILES = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, date, count(*) AS ticks, quantile_disc(points, 0.5) AS p50, quantile_disc(points, 0.9) AS p90,
       quantile_disc(points, 0.99) AS p99
FROM valid GROUP BY symbol, ROLLUP (date)
"""
