-- Labelled rows, anomalies and anomaly rate per exact date.
SELECT epoch_ms(Date) AS Date, count(*) AS n, count(*) FILTER (WHERE target = '1') AS anomalies,
       count(*) FILTER (WHERE target = '1')::DOUBLE / count(*) AS rate
FROM train_readings WHERE target IN ('0', '1') AND Date IS NOT NULL GROUP BY 1
