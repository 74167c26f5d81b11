-- Runs of two or more reports with equal production, and the readings of the same id from their start to their end.
WITH orders AS (
    SELECT DISTINCT product, time, CASE WHEN production = 0 THEN CAST(0 AS FLOAT) ELSE production END AS production
    FROM work_orders WHERE product IS NOT NULL AND time IS NOT NULL AND isfinite(production)
), readings AS (
    SELECT DISTINCT id, time, CASE WHEN val = 0 THEN CAST(0 AS FLOAT) ELSE val END AS val
    FROM sensor_metrics WHERE id IS NOT NULL AND time IS NOT NULL AND isfinite(val)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY time, production) AS place,
           row_number() OVER (PARTITION BY product, production ORDER BY time) AS among_equal,
           count(*) OVER (PARTITION BY product) AS last_place
    FROM orders
), stops AS (
    SELECT product, min(time) AS stop_start, max(time) AS stop_end, production, count(*) AS reports,
           max(place) = max(last_place) AS lasting, row_number() OVER () AS stop
    FROM numbered GROUP BY product, production, place - among_equal HAVING count(*) > 1
)
SELECT product, stop_start, stop_end, production, reports, lasting, count(val) AS readings, quantile_disc(val, 0.5) AS median_val
FROM stops LEFT JOIN readings ON id = product AND readings.time BETWEEN stop_start AND stop_end
GROUP BY stop, product, stop_start, stop_end, production, reports, lasting
