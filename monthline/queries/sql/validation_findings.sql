WITH nulls AS (
    SELECT run_id, unnest([1, 2, 3]) AS turn, unnest(['indicador', 'periodo', 'valor']) AS subject,
           count(*) - unnest([count(indicador), count(periodo), count(valor)]) AS n,
           count(*) AS n_rows
    FROM staged
    GROUP BY run_id
),
kept AS (SELECT * FROM flagged_rows ANTI JOIN runs_over_null_limit USING (run_id)),
counted AS (
    SELECT run_id, 'structure' AS check_name, NULL::VARCHAR AS subject, 'info' AS severity,
           count(*) AS n
    FROM staged GROUP BY run_id
    UNION ALL
    SELECT NULL, 'structure', NULL, 'critical', 0 WHERE NOT EXISTS (FROM staged)
    UNION ALL
    SELECT run_id, 'nulls', subject, if(10 * n > n_rows, 'critical', 'warning'), n
    FROM nulls
    WHERE n > 0 AND NOT EXISTS (
        FROM nulls AS earlier
        WHERE earlier.run_id = nulls.run_id AND earlier.turn < nulls.turn
          AND 10 * earlier.n > earlier.n_rows
    )
    UNION ALL
    SELECT run_id, 'duplicates', NULL, 'warning', count(*)
    FROM staged SEMI JOIN kept USING (run_id) ANTI JOIN first_rows USING (pos)
    GROUP BY run_id
    UNION ALL
    SELECT run_id, 'absent_series', indicador, 'warning', 0
    FROM (FROM (SELECT DISTINCT run_id FROM kept), range_rules)
    ANTI JOIN kept USING (run_id, indicador)
    UNION ALL
    SELECT run_id, 'outliers', indicador, 'warning', count(*)
    FROM kept WHERE is_outlier GROUP BY run_id, indicador
)
SELECT *, NULL::DOUBLE AS minimo, NULL::DOUBLE AS maximo, NULL::DOUBLE AS promedio FROM counted
UNION ALL
SELECT run_id, 'stats', indicador, 'info', count(*), min(valor), max(valor), avg(valor)
FROM kept WHERE indicador IS NOT NULL GROUP BY run_id, indicador
