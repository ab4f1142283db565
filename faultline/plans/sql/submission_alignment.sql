-- Whether the template lists exactly the test IDs.
WITH t AS (SELECT DISTINCT ID FROM test_readings), s AS (SELECT DISTINCT ID FROM sample_submission),
j AS (SELECT t.ID AS tid, s.ID AS sid FROM t FULL OUTER JOIN s ON t.ID = s.ID)
SELECT count(tid) AS test_ids, count(sid) AS template_ids, count(*) FILTER (WHERE tid IS NOT NULL AND sid IS NOT NULL) AS matched,
       count(*) FILTER (WHERE tid IS NOT NULL AND sid IS NULL) AS only_test,
       count(*) FILTER (WHERE tid IS NULL AND sid IS NOT NULL) AS only_template,
       (SELECT count(*) FROM sample_submission) AS template_rows,
       (SELECT count(*) FROM sample_submission WHERE target IS NULL OR target NOT IN ('0', '1')) AS bad_targets
FROM j
