WITH described AS (
    SELECT *, year(fecha)::INT AS anio
    FROM stored_facts
    LEFT JOIN months USING (periodo)
    LEFT JOIN series_catalog USING (indicador)
    LEFT JOIN range_rules USING (indicador)
)
SELECT ['concepto_anio', 'concepto', 'anio', 'total'][grouping(concepto, anio) + 1] AS level,
       concepto, anio, count(*) AS n_rows, count(DISTINCT indicador) AS n_series,
       count(*) - count(valor) AS n_null,
       count(*) - count(limite_inferior) AS n_unruled,
       count(*) FILTER (valor < limite_inferior OR valor > limite_superior) AS n_outliers
FROM described
GROUP BY CUBE (concepto, anio)
HAVING count(*) > 0
