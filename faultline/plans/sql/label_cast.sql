-- Each stored target value with its integer label, validity and count.
SELECT target AS value, CASE WHEN target = '0' THEN 0 WHEN target = '1' THEN 1 END AS label,
       target IN ('0', '1') IS TRUE AS valid, count(*) AS n
FROM train_readings GROUP BY target
