-- The 25 single-model features of labelled readings, nulls as 0.
WITH lab AS (
  SELECT ID, CAST(target AS INTEGER) AS label, epoch_ms(Date) AS Date,
         CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2, CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4, CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5
  FROM train_readings WHERE target IN ('0', '1')),
l AS (SELECT *, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5 FROM lab),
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
FROM l)
SELECT ID, label, coalesce(X1, 0) AS X1, coalesce(X2, 0) AS X2, coalesce(X3, 0) AS X3, coalesce(X4, 0) AS X4, coalesce(X5, 0) AS X5,
       coalesce(log_X1, 0) AS log_X1, coalesce(log_X2, 0) AS log_X2, coalesce(log_X3, 0) AS log_X3, coalesce(log_X4, 0) AS log_X4, coalesce(log_X5, 0) AS log_X5,
       X3_extreme, X4_extreme, X3_very AS X3_very_ext, X4_very AS X4_very_ext, X1_extreme,
       coalesce(total_log_extremity, 0) AS total_log_extremity, coalesce(max_log_extremity, 0) AS max_log_extremity, X4_normal AS X4_is_normal_val, X3_is_one,
       coalesce(year, 0) AS year, coalesce(month, 0) AS month, coalesce(dayofyear, 0) AS dayofyear, coalesce(dayofweek, 0) AS dayofweek, coalesce(log_X4_minus_X3, 0) AS log_X4_minus_X3, coalesce(log_X1_minus_X2, 0) AS log_X1_minus_X2
FROM f
