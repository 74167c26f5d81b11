-- Work orders where the product's counter fell below its previous report.
WITH deltas AS (
  SELECT time, product, production,
         lag(production) OVER w AS previous,
         production - lag(production) OVER w AS diff
  FROM work_orders
  WINDOW w AS (PARTITION BY product ORDER BY time ASC NULLS FIRST, production ASC NULLS FIRST)
)
SELECT product, time, production, previous, -diff AS drop
FROM deltas
WHERE diff < 0 AND NOT isnan(diff)
