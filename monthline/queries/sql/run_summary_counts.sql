WITH planned AS (
    SELECT indicador, coalesce(mark, DATE '2019-12-01') AS resumes_after, outcome
    FROM series_catalog
    LEFT JOIN marks USING (indicador)
    LEFT JOIN (FROM responses WHERE is_latest) USING (indicador)
    WHERE resumes_after < DATE '2025-12-01'
),
received AS (
    SELECT * FROM entries JOIN planned USING (indicador)
    WHERE is_latest AND fecha > resumes_after AND fecha <= DATE '2025-12-01'
),
batch AS (
    SELECT * FROM received LEFT JOIN range_rules USING (indicador)
    WHERE valor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY entry_pos) = 1
),
counts AS (
    SELECT (SELECT count(*) FROM planned) AS n_planned,
           (SELECT count(*) FROM planned WHERE outcome IS DISTINCT FROM 'ok') AS n_failed,
           (SELECT count(*) FROM received) AS n_received,
           (SELECT count(valor) FROM received) - count(*) AS n_duplicates,
           count(*) AS n_rows,
           count(DISTINCT indicador) AS n_series,
           count(*) FILTER (valor < limite_inferior OR valor > limite_superior) AS n_outliers,
           count(*) FILTER (length(indicador) > 100 OR length(nombre_api) > 300) > 0 AS overlong
    FROM batch
)
SELECT CASE WHEN overlong OR (n_failed > 0 AND n_failed = n_planned) THEN 'FAILED'
            WHEN n_failed > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS estado,
       * EXCLUDE (overlong),
       if(overlong, 0, n_rows) AS n_loaded
FROM counts
