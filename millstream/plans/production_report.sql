-- Production report: top three production changes per product, each with the
-- reading of the same id nearest in time inside its calendar search band.
WITH deltas AS (
  SELECT *, production - lag(production) OVER (
           PARTITION BY product ORDER BY time ASC NULLS FIRST, production ASC NULLS FIRST) AS diff
  FROM work_orders
), ranked AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY product
           ORDER BY diff DESC NULLS LAST, time ASC NULLS FIRST, production ASC NULLS FIRST) AS INT) AS rnk
  FROM deltas
), peaks AS (
  SELECT * FROM ranked WHERE rnk <= 3
)
SELECT p.product, p.rnk, p.time AS peak_time, CAST(p.diff AS DOUBLE) AS diff,
       CAST(m.id AS BIGINT) AS id, CAST(m.val AS DOUBLE) AS value, m.time AS time
FROM peaks p
LEFT JOIN sensor_metrics m
  ON m.id = p.product
 AND epoch_us(m.time) BETWEEN (epoch_us(p.time) // 86400000000 - 1) * 86400000000
                          AND (epoch_us(p.time) // 86400000000 + 1) * 86400000000
QUALIFY row_number() OVER (
  PARTITION BY p.product, p.rnk
  ORDER BY abs(epoch_us(p.time) - epoch_us(m.time)) ASC NULLS LAST, m.time ASC NULLS LAST,
           m.val ASC NULLS FIRST) = 1
