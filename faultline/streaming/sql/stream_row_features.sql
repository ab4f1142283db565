-- Extended row features of every test reading.
WITH t AS (SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
                  CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4 FROM test_readings)
SELECT ID, log_X3, log_X4,
  CASE WHEN log_X3 > 10 THEN 1 ELSE 0 END AS X3_extreme,
  CASE WHEN log_X4 > 10 THEN 1 ELSE 0 END AS X4_extreme,
  CASE WHEN log_X3 > 30 THEN 1 ELSE 0 END AS X3_very_extreme,
  CASE WHEN log_X4 > 50 THEN 1 ELSE 0 END AS X4_very_extreme,
  CASE WHEN log_X1 > 1.25 THEN 1 ELSE 0 END AS X1_extreme,
  CASE WHEN log_X3 > 10 OR log_X4 > 10 THEN 1 ELSE 0 END AS any_extreme,
  greatest(log_X3, log_X4) AS max_log_extremity,
  CASE WHEN X4 IN (1.0::DOUBLE, 2.718281828459045::DOUBLE, 7.38905609893065::DOUBLE) THEN 1 ELSE 0 END AS X4_is_normal,
  CASE WHEN X3 = 1.0::DOUBLE THEN 1 ELSE 0 END AS X3_is_one,
  CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
  CAST(dayofyear(Date) AS INTEGER) AS dayofyear, CAST(isodow(Date) - 1 AS INTEGER) AS dayofweek
FROM t
