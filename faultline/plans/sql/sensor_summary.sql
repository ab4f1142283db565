-- Missing, NaN and non-positive counts, range and mean of each raw sensor.
SELECT 'train_readings' AS "table", 'X1' AS sensor, count(*) AS n, count(*) FILTER (WHERE X1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X1)) AS nans, count(*) FILTER (WHERE X1 <= 0 AND NOT isnan(X1)) AS nonpositive, min(X1) FILTER (WHERE NOT isnan(X1)) AS min_value, max(X1) FILTER (WHERE NOT isnan(X1)) AS max_value, avg(X1) FILTER (WHERE NOT isnan(X1)) AS mean_value FROM train_readings
UNION ALL
SELECT 'train_readings' AS "table", 'X2' AS sensor, count(*) AS n, count(*) FILTER (WHERE X2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X2)) AS nans, count(*) FILTER (WHERE X2 <= 0 AND NOT isnan(X2)) AS nonpositive, min(X2) FILTER (WHERE NOT isnan(X2)) AS min_value, max(X2) FILTER (WHERE NOT isnan(X2)) AS max_value, avg(X2) FILTER (WHERE NOT isnan(X2)) AS mean_value FROM train_readings
UNION ALL
SELECT 'train_readings' AS "table", 'X3' AS sensor, count(*) AS n, count(*) FILTER (WHERE X3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X3)) AS nans, count(*) FILTER (WHERE X3 <= 0 AND NOT isnan(X3)) AS nonpositive, min(X3) FILTER (WHERE NOT isnan(X3)) AS min_value, max(X3) FILTER (WHERE NOT isnan(X3)) AS max_value, avg(X3) FILTER (WHERE NOT isnan(X3)) AS mean_value FROM train_readings
UNION ALL
SELECT 'train_readings' AS "table", 'X4' AS sensor, count(*) AS n, count(*) FILTER (WHERE X4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X4)) AS nans, count(*) FILTER (WHERE X4 <= 0 AND NOT isnan(X4)) AS nonpositive, min(X4) FILTER (WHERE NOT isnan(X4)) AS min_value, max(X4) FILTER (WHERE NOT isnan(X4)) AS max_value, avg(X4) FILTER (WHERE NOT isnan(X4)) AS mean_value FROM train_readings
UNION ALL
SELECT 'train_readings' AS "table", 'X5' AS sensor, count(*) AS n, count(*) FILTER (WHERE X5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X5)) AS nans, count(*) FILTER (WHERE X5 <= 0 AND NOT isnan(X5)) AS nonpositive, min(X5) FILTER (WHERE NOT isnan(X5)) AS min_value, max(X5) FILTER (WHERE NOT isnan(X5)) AS max_value, avg(X5) FILTER (WHERE NOT isnan(X5)) AS mean_value FROM train_readings
UNION ALL
SELECT 'test_readings' AS "table", 'X1' AS sensor, count(*) AS n, count(*) FILTER (WHERE X1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X1)) AS nans, count(*) FILTER (WHERE X1 <= 0 AND NOT isnan(X1)) AS nonpositive, min(X1) FILTER (WHERE NOT isnan(X1)) AS min_value, max(X1) FILTER (WHERE NOT isnan(X1)) AS max_value, avg(X1) FILTER (WHERE NOT isnan(X1)) AS mean_value FROM test_readings
UNION ALL
SELECT 'test_readings' AS "table", 'X2' AS sensor, count(*) AS n, count(*) FILTER (WHERE X2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X2)) AS nans, count(*) FILTER (WHERE X2 <= 0 AND NOT isnan(X2)) AS nonpositive, min(X2) FILTER (WHERE NOT isnan(X2)) AS min_value, max(X2) FILTER (WHERE NOT isnan(X2)) AS max_value, avg(X2) FILTER (WHERE NOT isnan(X2)) AS mean_value FROM test_readings
UNION ALL
SELECT 'test_readings' AS "table", 'X3' AS sensor, count(*) AS n, count(*) FILTER (WHERE X3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X3)) AS nans, count(*) FILTER (WHERE X3 <= 0 AND NOT isnan(X3)) AS nonpositive, min(X3) FILTER (WHERE NOT isnan(X3)) AS min_value, max(X3) FILTER (WHERE NOT isnan(X3)) AS max_value, avg(X3) FILTER (WHERE NOT isnan(X3)) AS mean_value FROM test_readings
UNION ALL
SELECT 'test_readings' AS "table", 'X4' AS sensor, count(*) AS n, count(*) FILTER (WHERE X4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X4)) AS nans, count(*) FILTER (WHERE X4 <= 0 AND NOT isnan(X4)) AS nonpositive, min(X4) FILTER (WHERE NOT isnan(X4)) AS min_value, max(X4) FILTER (WHERE NOT isnan(X4)) AS max_value, avg(X4) FILTER (WHERE NOT isnan(X4)) AS mean_value FROM test_readings
UNION ALL
SELECT 'test_readings' AS "table", 'X5' AS sensor, count(*) AS n, count(*) FILTER (WHERE X5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(X5)) AS nans, count(*) FILTER (WHERE X5 <= 0 AND NOT isnan(X5)) AS nonpositive, min(X5) FILTER (WHERE NOT isnan(X5)) AS min_value, max(X5) FILTER (WHERE NOT isnan(X5)) AS max_value, avg(X5) FILTER (WHERE NOT isnan(X5)) AS mean_value FROM test_readings
