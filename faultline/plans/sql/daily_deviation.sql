-- Each test reading with its date's statistics and its deviations from them.
WITH pooled AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5, 'train' AS source FROM train_readings
  UNION ALL
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END, 'test' FROM test_readings
),
daily AS (
  SELECT Date,
         max(log_X3) AS d_X3_max, max(log_X4) AS d_X4_max,
         avg(log_X3) AS d_X3_mean, avg(log_X4) AS d_X4_mean,
         coalesce(stddev_samp(log_X3), 0) AS d_X3_std, coalesce(stddev_samp(log_X4), 0) AS d_X4_std,
         stddev_samp(log_X1) AS d_X1_std, stddev_samp(log_X2) AS d_X2_std,
         count(log_X3) AS d_n
  FROM pooled WHERE Date IS NOT NULL GROUP BY Date
),
t AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5,
         CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5
  FROM test_readings
)
SELECT t.ID, d.d_X3_mean, d.d_X4_mean, d.d_X3_max, d.d_X4_max,
       t.log_X3 - d.d_X3_mean AS X3_dev_from_daily_mean, t.log_X4 - d.d_X4_mean AS X4_dev_from_daily_mean,
       d.d_X3_max - t.log_X3 AS X3_dev_from_daily_max, d.d_X4_max - t.log_X4 AS X4_dev_from_daily_max
FROM t LEFT JOIN daily d ON t.Date = d.Date
