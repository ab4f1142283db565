-- Per exact date: max, mean, sample std and count of the pooled X3 and X4 logs.
WITH pooled AS (
  SELECT epoch_ms(Date) AS Date, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4 FROM train_readings
  UNION ALL SELECT epoch_ms(Date), CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END FROM test_readings)
SELECT Date, max(log_X3) AS d_X3_max, max(log_X4) AS d_X4_max, avg(log_X3) AS d_X3_mean, avg(log_X4) AS d_X4_mean,
       coalesce(stddev_samp(log_X3), 0) AS d_X3_std, coalesce(stddev_samp(log_X4), 0) AS d_X4_std, count(log_X3) AS d_n
FROM pooled WHERE Date IS NOT NULL GROUP BY Date
