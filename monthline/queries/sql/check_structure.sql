SELECT run_id, 'info' AS severity, count(*) AS n, n || ' rows staged' AS message
FROM staged_rows GROUP BY run_id
UNION ALL
SELECT run_id, 'info', count(DISTINCT indicador) AS n, n || ' series staged'
FROM staged_rows GROUP BY run_id
UNION ALL
SELECT NULL, 'critical', 0, 'the input is empty' WHERE NOT EXISTS (FROM staged_rows)
