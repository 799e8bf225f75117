WITH counts AS (
    SELECT run_id, count(DISTINCT indicador) AS n_series,
           count(pos) AS estructura,
           count(pos) - count(valor) AS nulos,
           count(pos) - count(DISTINCT (indicador, periodo)) FILTER (pos IS NOT NULL) AS duplicados,
           count(*) FILTER (valor < limite_inferior OR valor > limite_superior) AS rangos
    FROM load_runs LEFT JOIN staged USING (run_id) LEFT JOIN range_rules USING (indicador)
    GROUP BY run_id
)
SELECT run_id, check_name, check_name = 'estructura' OR n = 0 AS ok, n,
       CASE check_name
           WHEN 'estructura' THEN n || ' registros, ' || n_series || ' indicadores'
           WHEN 'nulos' THEN
               if(ok, 'Sin valores nulos en columnas críticas', n || ' valores nulos en ''valor''')
           WHEN 'duplicados' THEN
               if(ok, 'Sin registros duplicados', n || ' registros duplicados eliminados')
           ELSE
               if(ok, 'Todos los valores dentro del rango esperado', n || ' valores fuera de rango')
       END AS message
FROM (UNPIVOT counts ON estructura, nulos, duplicados, rangos INTO NAME check_name VALUE n)
