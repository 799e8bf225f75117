WITH counts AS (
    SELECT run_id, count(*) AS n_rows,
           count(*) - count(indicador) AS indicador,
           count(*) - count(periodo) AS periodo,
           count(*) - count(valor) AS valor
    FROM staged
    GROUP BY run_id
)
SELECT run_id, column_name, n_rows, n_null, n_null / n_rows * 100 AS pct_null,
       CASE WHEN 10 * n_null > n_rows THEN 'critical' WHEN n_null > 0 THEN 'warning'
            ELSE 'ok' END AS severity
FROM (UNPIVOT counts ON indicador, periodo, valor INTO NAME column_name VALUE n_null)
