-- Observed dates numbered in order, with whole days since the previous one.
WITH pooled AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5, 'train' AS source FROM train_readings
  UNION ALL
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END, 'test' FROM test_readings
),
per AS (SELECT Date, count(*) AS n_rows FROM pooled WHERE Date IS NOT NULL GROUP BY Date)
SELECT Date, CAST(row_number() OVER (ORDER BY Date) AS INTEGER) AS seq,
       CAST(floor((epoch_ms(Date) - epoch_ms(lag(Date) OVER (ORDER BY Date))) / 86400000.0) AS INTEGER) AS gap_days,
       n_rows
FROM per
