-- The 57 ensemble features of labelled train rows and all test rows, nulls as 0.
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
trail AS (
  SELECT *,
    max(d_X3_max) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X3_max,
    max(d_X4_max) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X4_max,
    avg(d_X3_mean) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X3_mean,
    avg(d_X4_mean) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X4_mean,
    avg(d_X3_std) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X3_std,
    avg(d_X4_std) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3_X4_std,
    max(d_X3_max) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X3_max,
    max(d_X4_max) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X4_max,
    avg(d_X3_mean) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X3_mean,
    avg(d_X4_mean) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X4_mean,
    avg(d_X3_std) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X3_std,
    avg(d_X4_std) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS r7_X4_std,
    max(d_X3_max) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X3_max,
    max(d_X4_max) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X4_max,
    avg(d_X3_mean) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X3_mean,
    avg(d_X4_mean) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X4_mean,
    avg(d_X3_std) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X3_std,
    avg(d_X4_std) OVER (ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS r14_X4_std,
    lag(d_X3_max) OVER (ORDER BY Date) / nullif(avg(d_X3_mean) OVER (ORDER BY Date ROWS BETWEEN 8 PRECEDING AND 2 PRECEDING) + 1e-6, 0) AS X3_spike_ratio,
    lag(d_X4_max) OVER (ORDER BY Date) / nullif(avg(d_X4_mean) OVER (ORDER BY Date ROWS BETWEEN 8 PRECEDING AND 2 PRECEDING) + 1e-6, 0) AS X4_spike_ratio
  FROM daily
),
rows AS (
  SELECT ID, CAST(target AS INTEGER) AS label, 'train' AS split, epoch_ms(Date) AS Date,
         CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2, CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4, CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5
  FROM train_readings WHERE target IN ('0', '1')
  UNION ALL
  SELECT ID, NULL, 'test', epoch_ms(Date), CASE WHEN isnan(X1) THEN NULL ELSE X1 END, CASE WHEN isnan(X2) THEN NULL ELSE X2 END, CASE WHEN isnan(X3) THEN NULL ELSE X3 END, CASE WHEN isnan(X4) THEN NULL ELSE X4 END, CASE WHEN isnan(X5) THEN NULL ELSE X5 END FROM test_readings),
l AS (SELECT *, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5 FROM rows),
f AS (SELECT *,
  CASE WHEN log_X3 > 10 THEN 1 ELSE 0 END AS X3_extreme,
  CASE WHEN log_X4 > 10 THEN 1 ELSE 0 END AS X4_extreme,
  CASE WHEN log_X3 > 30 THEN 1 ELSE 0 END AS X3_very,
  CASE WHEN log_X4 > 50 THEN 1 ELSE 0 END AS X4_very,
  CASE WHEN log_X1 > 1.25 THEN 1 ELSE 0 END AS X1_extreme,
  log_X3 + log_X4 AS total_log_extremity, greatest(log_X3, log_X4) AS max_log_extremity,
  CASE WHEN log_X3 > 10 OR log_X4 > 10 THEN 1 ELSE 0 END AS any_extreme,
  CASE WHEN X4 IN (1.0::DOUBLE, 2.718281828459045::DOUBLE, 7.38905609893065::DOUBLE) THEN 1 ELSE 0 END AS X4_normal,
  CASE WHEN X3 = 1.0::DOUBLE THEN 1 ELSE 0 END AS X3_is_one,
  log_X4 - log_X3 AS log_X4_minus_X3, log_X1 - log_X2 AS log_X1_minus_X2, log_X3 * log_X4 AS log_X3_times_X4,
  CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
  CAST(dayofyear(Date) AS INTEGER) AS dayofyear, CAST(isodow(Date) - 1 AS INTEGER) AS dayofweek
FROM l),
j AS (SELECT f.*, t.d_X3_max, t.d_X4_max, t.d_X3_mean, t.d_X4_mean, t.d_X3_std, t.d_X4_std, t.d_X1_std, t.d_X2_std, t.r3_X3_max, t.r3_X4_max, t.r3_X3_mean, t.r3_X4_mean, t.r7_X3_max, t.r7_X4_max, t.r7_X3_mean, t.r7_X4_mean, t.r14_X3_max, t.r14_X4_max, t.r14_X3_mean, t.r14_X4_mean, t.r3_X3_std, t.r3_X4_std, t.r7_X3_std, t.r7_X4_std, t.X3_spike_ratio, t.X4_spike_ratio,
             f.log_X3 - t.d_X3_mean AS X3_dev_from_daily_mean, f.log_X4 - t.d_X4_mean AS X4_dev_from_daily_mean,
             t.d_X3_max - f.log_X3 AS X3_dev_from_daily_max, t.d_X4_max - f.log_X4 AS X4_dev_from_daily_max
      FROM f LEFT JOIN trail t ON f.Date = t.Date)
SELECT ID, label, split, coalesce(X1, 0) AS X1, coalesce(X2, 0) AS X2, coalesce(X3, 0) AS X3, coalesce(X4, 0) AS X4, coalesce(X5, 0) AS X5, coalesce(log_X1, 0) AS log_X1, coalesce(log_X2, 0) AS log_X2, coalesce(log_X3, 0) AS log_X3, coalesce(log_X4, 0) AS log_X4, coalesce(log_X5, 0) AS log_X5,
       X3_extreme, X4_extreme, X3_very AS X3_very_extreme, X4_very AS X4_very_extreme, X1_extreme,
       coalesce(total_log_extremity, 0) AS total_log_extremity, coalesce(max_log_extremity, 0) AS max_log_extremity, any_extreme, X4_normal AS X4_is_normal, X3_is_one,
       coalesce(log_X4_minus_X3, 0) AS log_X4_minus_X3, coalesce(log_X1_minus_X2, 0) AS log_X1_minus_X2, coalesce(log_X3_times_X4, 0) AS log_X3_times_X4,
       coalesce(year, 0) AS year, coalesce(month, 0) AS month, coalesce(dayofyear, 0) AS dayofyear, coalesce(dayofweek, 0) AS dayofweek,
       coalesce(d_X3_max, 0) AS d_X3_max, coalesce(d_X4_max, 0) AS d_X4_max, coalesce(d_X3_mean, 0) AS d_X3_mean, coalesce(d_X4_mean, 0) AS d_X4_mean, coalesce(d_X3_std, 0) AS d_X3_std, coalesce(d_X4_std, 0) AS d_X4_std, coalesce(d_X1_std, 0) AS d_X1_std, coalesce(d_X2_std, 0) AS d_X2_std, coalesce(r3_X3_max, 0) AS r3_X3_max, coalesce(r3_X4_max, 0) AS r3_X4_max, coalesce(r3_X3_mean, 0) AS r3_X3_mean, coalesce(r3_X4_mean, 0) AS r3_X4_mean, coalesce(r7_X3_max, 0) AS r7_X3_max, coalesce(r7_X4_max, 0) AS r7_X4_max, coalesce(r7_X3_mean, 0) AS r7_X3_mean, coalesce(r7_X4_mean, 0) AS r7_X4_mean, coalesce(r14_X3_max, 0) AS r14_X3_max, coalesce(r14_X4_max, 0) AS r14_X4_max, coalesce(r14_X3_mean, 0) AS r14_X3_mean, coalesce(r14_X4_mean, 0) AS r14_X4_mean, coalesce(r3_X3_std, 0) AS r3_X3_std, coalesce(r3_X4_std, 0) AS r3_X4_std, coalesce(r7_X3_std, 0) AS r7_X3_std, coalesce(r7_X4_std, 0) AS r7_X4_std, coalesce(X3_spike_ratio, 0) AS X3_spike_ratio, coalesce(X4_spike_ratio, 0) AS X4_spike_ratio,
       coalesce(X3_dev_from_daily_mean, 0) AS X3_dev_from_daily_mean, coalesce(X4_dev_from_daily_mean, 0) AS X4_dev_from_daily_mean, coalesce(X3_dev_from_daily_max, 0) AS X3_dev_from_daily_max, coalesce(X4_dev_from_daily_max, 0) AS X4_dev_from_daily_max
FROM j
