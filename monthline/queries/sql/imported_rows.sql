WITH batch AS (
    SELECT indicador, periodo, valor, nombre_api, fecha_carga FROM stored_facts
    UNION ALL
    SELECT indicador, periodo, valor, nombre_api, fecha_carga FROM staged
),
kept AS (
    SELECT * FROM batch
    WHERE (
        SELECT 10 * (count(*) - least(count(indicador), count(periodo), count(valor))) <= count(*)
        FROM batch
    )
    QUALIFY row_number() OVER (
        PARTITION BY indicador, periodo
        ORDER BY fecha_carga DESC NULLS LAST, valor NULLS LAST, nombre_api NULLS LAST
    ) = 1
),
loaded AS (
    SELECT * FROM kept
    WHERE length(indicador) <= 100 AND length(periodo) <= 20
      AND coalesce(length(nombre_api), 0) <= 300
),
derived AS (
    SELECT indicador, periodo,
           (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
           avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
    FROM loaded JOIN months USING (periodo)
    WHERE valor IS NOT NULL
    WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
)
SELECT indicador, periodo, valor, nombre_api, variacion_pct, media_movil_3m, fecha_carga
FROM loaded LEFT JOIN derived USING (indicador, periodo)
