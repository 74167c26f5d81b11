-- Every work order with the reading of the same id nearest in time inside its
-- calendar search band; one output row per work order row.
WITH probes AS (
  SELECT row_number() OVER () AS probe_no, time AS order_time, product, production
  FROM work_orders
)
SELECT p.order_time, p.product, p.production,
       CAST(m.id AS BIGINT) AS id, CAST(m.val AS DOUBLE) AS value, m.time AS time,
       CAST(abs(epoch_us(p.order_time) - epoch_us(m.time)) AS BIGINT) AS gap_us
FROM probes p
LEFT JOIN sensor_metrics m
  ON m.id = p.product
 AND epoch_us(m.time) BETWEEN (epoch_us(p.order_time) // 86400000000 - 1) * 86400000000
                          AND (epoch_us(p.order_time) // 86400000000 + 1) * 86400000000
QUALIFY row_number() OVER (
  PARTITION BY p.probe_no
  ORDER BY abs(epoch_us(p.order_time) - epoch_us(m.time)) ASC NULLS LAST, m.time ASC NULLS LAST,
           m.val ASC NULLS FIRST) = 1
