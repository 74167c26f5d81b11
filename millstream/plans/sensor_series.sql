-- Every reading of the hot sensor 7, repeats kept.
SELECT id, val, time FROM sensor_metrics WHERE id = 7
