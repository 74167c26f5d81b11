-- Every work order numbered within its product from the largest change down.
WITH deltas AS (
  SELECT time, product, production,
         production - lag(production) OVER (
           PARTITION BY product ORDER BY time ASC NULLS FIRST, production ASC NULLS FIRST) AS diff
  FROM work_orders
)
SELECT product, CAST(row_number() OVER (
         PARTITION BY product
         ORDER BY diff DESC NULLS LAST, time ASC NULLS FIRST, production ASC NULLS FIRST) AS INT) AS rnk,
       time, production, diff
FROM deltas
