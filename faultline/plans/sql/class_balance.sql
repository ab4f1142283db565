-- Labelled rows, positives, rate, imbalance and invalid rows.
WITH c AS (
  SELECT count(*) FILTER (WHERE target IN ('0', '1')) AS total,
         count(*) FILTER (WHERE target = '1') AS positives,
         count(*) FILTER (WHERE target IS NULL OR target NOT IN ('0', '1')) AS invalid
  FROM train_readings)
SELECT total, positives, positives::DOUBLE / total AS rate,
       CASE WHEN positives > 0 THEN (1 - positives::DOUBLE / total) / (positives::DOUBLE / total) END AS imbalance, invalid
FROM c
