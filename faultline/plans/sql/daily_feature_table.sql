-- Daily statistics with trailing 3/7/14-date statistics and spike ratios.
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
)
SELECT Date, d_X3_max, d_X4_max, d_X3_mean, d_X4_mean, d_X3_std, d_X4_std, d_X1_std, d_X2_std,
       r3_X3_max, r3_X4_max, r3_X3_mean, r3_X4_mean, r3_X3_std, r3_X4_std,
       r7_X3_max, r7_X4_max, r7_X3_mean, r7_X4_mean, r7_X3_std, r7_X4_std,
       r14_X3_max, r14_X4_max, r14_X3_mean, r14_X4_mean, r14_X3_std, r14_X4_std,
       X3_spike_ratio, X4_spike_ratio
FROM trail
