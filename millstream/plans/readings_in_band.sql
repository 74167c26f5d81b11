-- Readings inside the calendar band of 2025-04-15 13:45:00 UTC:
-- 2025-04-14 00:00:00 to 2025-04-16 00:00:00 UTC, both inclusive (epoch microseconds).
SELECT id, val, time FROM sensor_metrics
WHERE epoch_us(time) BETWEEN 1744588800000000 AND 1744761600000000
