-- Training weight 115 for anomalies, 1 for normal readings.
WITH lab AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5, CAST(target AS INTEGER) AS label
  FROM train_readings WHERE target IN ('0', '1')
)
SELECT ID, label, CASE WHEN label = 1 THEN 115.0 ELSE 1.0 END::DOUBLE AS weight FROM lab
