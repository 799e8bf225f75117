WITH options AS (
    SELECT run_id, modo, indicadores, nullif(inicio, '') AS inicio, nullif(fin, '') AS fin
    FROM load_runs
),
ranges AS (
    SELECT run_id, indicador, codigo,
           coalesce(try_strptime(inicio, '%Y-%m'),
                    if(modo = 'full', NULL, mark + INTERVAL 1 MONTH),
                    DATE '2020-01-01') AS first_month,
           coalesce(try_strptime(fin, '%Y-%m'), DATE '2025-12-01') AS last_month
    FROM options, series_catalog LEFT JOIN marks USING (indicador)
    WHERE (coalesce(len(indicadores), 0) = 0 OR list_contains(indicadores, indicador))
      AND coalesce(regexp_full_match(inicio, '[1-9]\d\d\d-(0?[1-9]|1[0-2])'), true)
      AND coalesce(regexp_full_match(fin, '[1-9]\d\d\d-(0?[1-9]|1[0-2])'), true)
)
SELECT run_id, indicador, codigo,
       strftime(first_month, '%Y-%-m') AS inicio,
       strftime(last_month, '%Y-%-m') AS fin,
       codigo || '/json/' || inicio || '/' || fin AS request_path
FROM ranges
WHERE first_month <= last_month
