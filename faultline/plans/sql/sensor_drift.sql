-- Per field: values present, share missing, and the largest gap between the cumulative shares of train and test values.
WITH cells AS (
  SELECT * FROM (SELECT 'train' AS source, X1, X2, X3, X4, X5, CAST(Date AS DOUBLE) AS Date FROM train_readings
                 UNION ALL SELECT 'test', X1, X2, X3, X4, X5, CAST(Date AS DOUBLE) FROM test_readings)
  UNPIVOT INCLUDE NULLS (value FOR field IN (X1, X2, X3, X4, X5, Date))),
present AS (
  SELECT field, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source FROM cells),
counts AS (
  SELECT field, count(value) FILTER (WHERE source = 'train') AS n_train, count(value) FILTER (WHERE source = 'test') AS n_test,
         count(*) FILTER (WHERE source = 'train') AS all_train, count(*) FILTER (WHERE source = 'test') AS all_test
  FROM present GROUP BY field),
steps AS (
  SELECT field, value,
         sum(count(*) FILTER (WHERE source = 'train')) OVER (PARTITION BY field ORDER BY value) AS train,
         sum(count(*) FILTER (WHERE source = 'test')) OVER (PARTITION BY field ORDER BY value) AS test
  FROM present WHERE value IS NOT NULL GROUP BY field, value)
SELECT c.field, n_train, n_test, (all_train - n_train)::DOUBLE / nullif(all_train, 0) AS missing_train, (all_test - n_test)::DOUBLE / nullif(all_test, 0) AS missing_test,
       max(abs(train::DOUBLE / nullif(n_train, 0) - test::DOUBLE / nullif(n_test, 0))) AS drift
FROM counts c LEFT JOIN steps s ON s.field = c.field
GROUP BY c.field, n_train, n_test, all_train, all_test
