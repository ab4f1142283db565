-- IDs stored more than once, whether the copies agree and how many labels they carry.
SELECT ID, count(*) AS copies,
       count(DISTINCT (Date, X1, X2, X3, X4, X5, target)) = 1 AS identical,
       count(DISTINCT target) AS labels
FROM train_readings GROUP BY ID HAVING count(*) > 1
