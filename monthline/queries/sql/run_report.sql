WITH planned AS (
    SELECT indicador, mark, coalesce(mark, DATE '2019-12-01') AS resumes_after,
           CASE WHEN resumes_after >= DATE '2025-12-01' THEN 'up_to_date'
                WHEN latest.outcome = 'ok' THEN 'fetched' ELSE 'failed' END AS outcome
    FROM series_catalog
    LEFT JOIN marks USING (indicador)
    LEFT JOIN (FROM responses WHERE is_latest) AS latest USING (indicador)
),
received AS (
    SELECT indicador, count(*) AS n
    FROM entries JOIN planned USING (indicador)
    WHERE is_latest AND fecha > resumes_after AND fecha <= DATE '2025-12-01'
    GROUP BY indicador
),
figures AS (
    SELECT indicador, count(*) AS n_rows,
           count(*) FILTER (valor < limite_inferior OR valor > limite_superior) AS n_outliers,
           min(valor) AS minimo, max(valor) AS maximo, avg(valor) AS promedio
    FROM latest_entries JOIN planned USING (indicador) LEFT JOIN range_rules USING (indicador)
    WHERE fecha > resumes_after AND fecha <= DATE '2025-12-01'
    GROUP BY indicador
)
SELECT indicador, months.periodo AS ultimo_periodo, outcome,
       if(outcome = 'fetched', coalesce(n, 0), NULL) AS n_received,
       if(EXISTS (FROM figures), coalesce(n_rows, 0), NULL) AS registros,
       if(EXISTS (FROM figures), coalesce(n_outliers, 0), NULL) AS outliers,
       minimo, maximo, promedio
FROM planned
LEFT JOIN months ON fecha = mark
LEFT JOIN received USING (indicador)
LEFT JOIN figures USING (indicador)
