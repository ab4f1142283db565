-- Labelled rows, anomalies, rate and days with readings per calendar month.
WITH lab AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5, CAST(target AS INTEGER) AS label
  FROM train_readings WHERE target IN ('0', '1')
)
SELECT CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month, count(*) AS n,
       count(*) FILTER (WHERE label = 1) AS anomalies,
       count(*) FILTER (WHERE label = 1)::DOUBLE / count(*) AS rate,
       count(DISTINCT CAST(Date AS DATE)) AS days
FROM lab WHERE Date IS NOT NULL GROUP BY 1, 2
