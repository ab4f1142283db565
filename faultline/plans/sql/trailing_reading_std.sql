-- Per day: count and sample deviation of the X3 and X4 logs of all readings of the seven calendar days before.
WITH pooled AS (
  SELECT CAST(epoch_ms(Date) AS DATE) AS day, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4
  FROM (SELECT Date, X3, X4 FROM train_readings UNION ALL SELECT Date, X3, X4 FROM test_readings)
  WHERE Date IS NOT NULL),
days AS (SELECT DISTINCT day FROM pooled)
SELECT d.day, count(l.log_X3) AS n7_X3, stddev_samp(l.log_X3) AS std7_X3, count(l.log_X4) AS n7_X4, stddev_samp(l.log_X4) AS std7_X4
FROM days d LEFT JOIN pooled l ON l.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.day
