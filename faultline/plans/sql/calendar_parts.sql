-- Epoch-millisecond dates as timestamps with calendar parts (Monday 0).
WITH t AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5,
         CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5
  FROM test_readings
)
SELECT ID, Date AS ts, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       CAST(dayofyear(Date) AS INTEGER) AS dayofyear, CAST(isodow(Date) - 1 AS INTEGER) AS dayofweek
FROM t
