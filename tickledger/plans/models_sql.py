"""DuckDB reference SQL for the walk-forward forecast, the only model with a closed-form solution."""

from tickledger.plans.inputs_sql import TICK_ORDER_BY, VALID_TICKS_CTE

WALK_FORWARD_FORECAST = f"""
WITH {VALID_TICKS_CTE}, bars AS (
    SELECT symbol, date, epoch(date_trunc('second', timestamp_utc)) AS second, last(level {TICK_ORDER_BY}) AS level,
           last(coalesce((bid_volume - ask_volume) / nullif(bid_volume + ask_volume, 0), 0) {TICK_ORDER_BY}) AS z
    FROM valid GROUP BY ALL
), examples AS (
    SELECT symbol, date, z, (level - lag(level) OVER w)::DOUBLE AS x, (lead(level) OVER w - level)::DOUBLE AS y
    FROM bars WINDOW w AS (PARTITION BY symbol, date ORDER BY second)
    QUALIFY second - lag(second) OVER w <= 60 AND lead(second) OVER w - second <= 60
), fits AS (
    SELECT d.symbol, d.date, count(*) AS train_count,
           (sum(x * x) + 1) * (sum(z * z) + 1) - sum(x * z) * sum(x * z) AS determinant,
           ((sum(z * z) + 1) * sum(x * y) - sum(x * z) * sum(z * y)) / determinant AS weight_x,
           ((sum(x * x) + 1) * sum(z * y) - sum(x * z) * sum(x * y)) / determinant AS weight_z
    FROM (SELECT DISTINCT symbol, date FROM examples) d JOIN examples e ON e.symbol = d.symbol AND e.date < d.date
    GROUP BY d.symbol, d.date HAVING count(*) >= 20
)
SELECT symbol, date, train_count, count(*) AS test_count, weight_x, weight_z,
       sqrt(avg(pow(y - weight_x * x - weight_z * z, 2))) AS rmse, sqrt(avg(y * y)) AS baseline_rmse
FROM fits JOIN examples USING (symbol, date) GROUP BY ALL
"""
