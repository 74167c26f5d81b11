-- Every work order with its production change since the product's previous report.
SELECT time, product, production,
       production - lag(production) OVER (
         PARTITION BY product ORDER BY time ASC NULLS FIRST, production ASC NULLS FIRST) AS diff
FROM work_orders
