-- The reading of sensor 7 nearest to 2025-04-15 13:45:00.5 UTC inside its calendar band.
SELECT CAST(id AS BIGINT) AS id, CAST(val AS DOUBLE) AS value, time,
       CAST(abs(epoch_us(time) - 1744724700500000) AS BIGINT) AS gap_us
FROM sensor_metrics
WHERE id = 7 AND epoch_us(time) BETWEEN 1744588800000000 AND 1744761600000000
ORDER BY abs(epoch_us(time) - 1744724700500000), time, val ASC NULLS FIRST
LIMIT 1
