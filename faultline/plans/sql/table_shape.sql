-- Rows and columns of each input table.
SELECT 'train_readings' AS "table", count(*) AS n_rows, 8 AS n_columns FROM train_readings
UNION ALL SELECT 'test_readings', count(*), 7 FROM test_readings
UNION ALL SELECT 'sample_submission', count(*), 2 FROM sample_submission
