-- Readings that are not finite or over ten spreads away from their sensor's usual level.
WITH readings AS (
    SELECT DISTINCT id, CASE WHEN val = 0 THEN CAST(0 AS FLOAT) ELSE val END AS val, time
    FROM sensor_metrics WHERE id IS NOT NULL AND val IS NOT NULL AND time IS NOT NULL
), levels AS (
    SELECT id, quantile_disc(CAST(val AS DOUBLE), 0.5) AS usual, count(*) AS n
    FROM readings WHERE isfinite(val) GROUP BY id
), spreads AS (
    SELECT id, quantile_disc(abs(CAST(val AS DOUBLE) - usual), 0.5) AS spread
    FROM readings JOIN levels USING (id) WHERE isfinite(val) GROUP BY id
)
SELECT id, val, time, CASE WHEN isfinite(val) THEN 'far_off' ELSE 'not_finite' END AS reason, usual, spread
FROM readings LEFT JOIN levels USING (id) LEFT JOIN spreads USING (id)
WHERE NOT isfinite(val) OR (n >= 10 AND abs(CAST(val AS DOUBLE) - usual) > 10 * spread)
