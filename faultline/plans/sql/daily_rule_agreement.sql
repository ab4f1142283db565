-- Per date: rows, rule-flagged rows, anomalies and rows both flagged and anomalous.
WITH lab AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5, CAST(target AS INTEGER) AS label
  FROM train_readings WHERE target IN ('0', '1')
),
lablog AS (
  SELECT *, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS log_X1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS log_X2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS log_X3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS log_X4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS log_X5 FROM lab
),
p AS (SELECT Date, label, coalesce(log_X3 > 10 OR log_X4 > 10, false) AS flagged FROM lablog WHERE Date IS NOT NULL)
SELECT Date, count(*) AS n, count(*) FILTER (WHERE flagged) AS flagged, count(*) FILTER (WHERE label = 1) AS anomalies,
       count(*) FILTER (WHERE flagged AND label = 1) AS both
FROM p GROUP BY Date
