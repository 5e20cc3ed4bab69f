"""DuckDB reference SQL for the event and volatility queries."""

from tickledger.plans.inputs_sql import (
    SECOND_BARS_CTE,
    TICK_ORDER_BY,
    BAR_CHANGES_CTE,
    VALID_TICKS_CTE,
)

SECONDS_TO_EVENTS = f"""
WITH {BAR_CHANGES_CTE}
SELECT symbol, ts_second, 'price_jump' AS event_type, change AS magnitude FROM steps WHERE abs(change) > 5e-4
UNION ALL SELECT symbol, ts_second, 'feed_gap', pause FROM steps WHERE pause > 300
UNION ALL SELECT symbol, ts_second, 'wide_spread', max_spread FROM steps WHERE max_spread > 5e-3
"""

ROLLING_SECOND_STATS = f"""
WITH {SECOND_BARS_CTE}, stats AS (
    SELECT symbol, ts_second, close, (sum(ticks) OVER minute)::BIGINT AS ticks_60,
           max(close) OVER minute - min(close) OVER minute AS range_60,
           sum(bid_volume) OVER minute / nullif(sum(bid_volume + ask_volume) OVER minute, 0) AS bid_share_60,
           avg(close) OVER (PARTITION BY symbol ORDER BY ts_second RANGE INTERVAL 299 SECOND PRECEDING)
               AS mean_close_300
    FROM bars WINDOW minute AS (PARTITION BY symbol ORDER BY ts_second RANGE INTERVAL 59 SECOND PRECEDING)
)
SELECT s.*, s.close - b.close AS change_60
FROM stats s ASOF LEFT JOIN bars b ON s.symbol = b.symbol AND s.ts_second - INTERVAL 60 SECOND >= b.ts_second
"""


def _forward_moves_cte(horizons: list[int]) -> str:
    return f"""{BAR_CHANGES_CTE}, moves AS (
    SELECT s.*, if(s.ts_second + to_seconds(horizon) <= last_second, b.close - s.close, NULL) AS moved
    FROM (SELECT *, unnest({horizons}) AS horizon FROM steps) s
    ASOF JOIN bars b ON s.symbol = b.symbol AND s.ts_second + to_seconds(horizon) >= b.ts_second
)"""


FORWARD_MOVES = f"""
WITH {_forward_moves_cte([1, 10, 60])}
SELECT symbol, ts_second, close, max(moved) FILTER (horizon = 1) AS move_1,
       max(moved) FILTER (horizon = 10) AS move_10, max(moved) FILTER (horizon = 60) AS move_60
FROM moves GROUP BY ALL
"""

JUMP_EVENT_STUDY = f"""
WITH {_forward_moves_cte([10, 60, 300])}
SELECT symbol, if(change > 0, 'up', 'down') AS direction, horizon AS horizon_seconds, count(*) AS jumps,
       avg(follow) AS mean_follow, count(*) FILTER (follow > 1e-6) AS continued,
       count(*) FILTER (follow < -1e-6) AS reversed
FROM (SELECT *, if(change > 0, moved, -moved) AS follow FROM moves)
WHERE abs(change) > 5e-4 AND pause <= 60 AND follow IS NOT NULL GROUP BY ALL
"""

REALIZED_VOLATILITY = f"""
WITH {VALID_TICKS_CTE}, closes AS (
    SELECT symbol, date, step_seconds, time_bucket(to_seconds(step_seconds), timestamp_utc) AS period,
           last(mid {TICK_ORDER_BY}) AS close
    FROM (SELECT *, unnest([1, 60, 300]) AS step_seconds FROM valid) GROUP BY ALL
)
SELECT symbol, date, step_seconds, count(r) AS return_count, sqrt(sum(r * r)) AS volatility
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, date, step_seconds ORDER BY period)) AS r FROM closes)
GROUP BY ALL
"""
