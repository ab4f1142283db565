-- Pearson correlation of each pair of sensor logs within each class.
WITH lab AS (
  SELECT CAST(target AS INTEGER) AS label, CASE WHEN X1 IS NULL OR isnan(X1) THEN NULL ELSE ln(greatest(X1, 1e-9)) END AS l1, CASE WHEN X2 IS NULL OR isnan(X2) THEN NULL ELSE ln(greatest(X2, 1e-9)) END AS l2, CASE WHEN X3 IS NULL OR isnan(X3) THEN NULL ELSE ln(greatest(X3, 1e-9)) END AS l3, CASE WHEN X4 IS NULL OR isnan(X4) THEN NULL ELSE ln(greatest(X4, 1e-9)) END AS l4, CASE WHEN X5 IS NULL OR isnan(X5) THEN NULL ELSE ln(greatest(X5, 1e-9)) END AS l5
  FROM train_readings WHERE target IN ('0', '1'))
SELECT label, 'X1' AS sensor_a, 'X2' AS sensor_b, corr(l1, l2) AS correlation, count(*) FILTER (WHERE l1 IS NOT NULL AND l2 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X1' AS sensor_a, 'X3' AS sensor_b, corr(l1, l3) AS correlation, count(*) FILTER (WHERE l1 IS NOT NULL AND l3 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X1' AS sensor_a, 'X4' AS sensor_b, corr(l1, l4) AS correlation, count(*) FILTER (WHERE l1 IS NOT NULL AND l4 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X1' AS sensor_a, 'X5' AS sensor_b, corr(l1, l5) AS correlation, count(*) FILTER (WHERE l1 IS NOT NULL AND l5 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X2' AS sensor_a, 'X3' AS sensor_b, corr(l2, l3) AS correlation, count(*) FILTER (WHERE l2 IS NOT NULL AND l3 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X2' AS sensor_a, 'X4' AS sensor_b, corr(l2, l4) AS correlation, count(*) FILTER (WHERE l2 IS NOT NULL AND l4 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X2' AS sensor_a, 'X5' AS sensor_b, corr(l2, l5) AS correlation, count(*) FILTER (WHERE l2 IS NOT NULL AND l5 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X3' AS sensor_a, 'X4' AS sensor_b, corr(l3, l4) AS correlation, count(*) FILTER (WHERE l3 IS NOT NULL AND l4 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X3' AS sensor_a, 'X5' AS sensor_b, corr(l3, l5) AS correlation, count(*) FILTER (WHERE l3 IS NOT NULL AND l5 IS NOT NULL) AS n FROM lab GROUP BY label
UNION ALL
SELECT label, 'X4' AS sensor_a, 'X5' AS sensor_b, corr(l4, l5) AS correlation, count(*) FILTER (WHERE l4 IS NOT NULL AND l5 IS NOT NULL) AS n FROM lab GROUP BY label
