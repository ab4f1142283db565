-- Dates holding at least 2% of all pooled readings, with their row counts.
WITH pooled AS (
  SELECT epoch_ms(Date) AS Date FROM train_readings
  UNION ALL SELECT epoch_ms(Date) FROM test_readings
)
SELECT Date, count(*) AS approx_rows FROM pooled
WHERE Date IS NOT NULL
GROUP BY Date HAVING count(*) >= 0.02 * (SELECT count(*) FROM pooled)
