-- One alert per test reading whose X3 or X4 log exceeds 10.
WITH t AS (SELECT ID, epoch_ms(Date) AS ts, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4 FROM test_readings)
SELECT ID, ts, greatest(log_X3, log_X4) AS max_log_extremity,
       CASE WHEN coalesce(log_X3 > 30 OR log_X4 > 50, false) THEN 'very' ELSE 'extreme' END AS severity
FROM t WHERE coalesce(log_X3 > 10 OR log_X4 > 10, false)
