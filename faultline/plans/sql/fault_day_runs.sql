-- Runs of consecutive calendar days with at least a tenth of readings anomalous.
WITH lab AS (
  SELECT ID, epoch_ms(Date) AS Date, CASE WHEN isnan(X1) THEN NULL ELSE X1 END AS X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2,
         CASE WHEN isnan(X3) THEN NULL ELSE X3 END AS X3, CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4,
         CASE WHEN isnan(X5) THEN NULL ELSE X5 END AS X5, CAST(target AS INTEGER) AS label
  FROM train_readings WHERE target IN ('0', '1')
),
d AS (SELECT CAST(Date AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE label = 1) AS anomalies
      FROM lab WHERE Date IS NOT NULL GROUP BY 1),
h AS (SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM d WHERE anomalies >= 0.1 * n)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
       sum(n)::BIGINT AS n, sum(anomalies)::BIGINT AS anomalies
FROM h GROUP BY run
