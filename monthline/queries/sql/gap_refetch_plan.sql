WITH lacking AS (
    SELECT *,
           year(fecha) * 12 + month(fecha)
               - row_number() OVER (PARTITION BY indicador ORDER BY fecha) AS stretch
    FROM (FROM series_catalog, months WHERE year(fecha) BETWEEN 2020 AND 2025)
    ANTI JOIN usable_facts USING (indicador, fecha)
)
SELECT indicador, codigo,
       strftime(min(fecha), '%Y-%-m') AS inicio, strftime(max(fecha), '%Y-%-m') AS fin,
       count(*)::INT AS n_months,
       CASE WHEN n_months = 72 THEN 'whole' WHEN inicio = '2020-1' THEN 'head'
            WHEN fin = '2025-12' THEN 'tail' ELSE 'hole' END AS kind
FROM lacking
GROUP BY indicador, codigo, stretch
