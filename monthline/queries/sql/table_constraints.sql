WITH counts AS (
    SELECT run_id,
           count(*) - count(indicador) AS null_indicador,
           count(*) - count(periodo) AS null_periodo,
           count(*) FILTER (length(indicador) > 100) AS long_indicador,
           count(*) FILTER (length(periodo) > 20) AS long_periodo,
           count(*) FILTER (length(nombre_api) > 300) AS long_nombre_api,
           count(indicador || periodo)
               - count(DISTINCT (indicador, periodo)) FILTER (indicador || periodo IS NOT NULL)
               AS repeated_key
    FROM staged_rows
    GROUP BY run_id
)
SELECT run_id, rule, n_violations, max(n_violations) OVER (PARTITION BY run_id) = 0 AS accepted
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (run_id)) INTO NAME rule VALUE n_violations)
