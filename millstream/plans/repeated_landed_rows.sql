-- Rows stored more than once in either landed table, with their number of copies.
SELECT 'sensor_metrics' AS source, id, val, time, CAST(NULL AS INTEGER) AS product,
       CAST(NULL AS FLOAT) AS production, count(*) AS copies
FROM sensor_metrics GROUP BY id, val, time HAVING count(*) > 1
UNION ALL
SELECT 'work_orders' AS source, CAST(NULL AS INTEGER) AS id, CAST(NULL AS FLOAT) AS val, time, product,
       production, count(*) AS copies
FROM work_orders GROUP BY time, product, production HAVING count(*) > 1
