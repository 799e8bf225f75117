WITH counts AS (
    SELECT run_id, indicador, count(pos) AS n_rows, count(*) FILTER (is_outlier) AS n_outliers
    FROM (SELECT run_id, indicador FROM (SELECT DISTINCT run_id FROM staged), range_rules)
    LEFT JOIN flagged_rows USING (run_id, indicador)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_rows = 0 THEN 'absent' WHEN n_outliers > 0 THEN 'outliers'
            ELSE 'ok' END AS status,
       (sum(n_outliers) OVER (PARTITION BY run_id))::BIGINT AS run_outliers
FROM counts
