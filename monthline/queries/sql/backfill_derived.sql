WITH derived AS (
    SELECT id,
           (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
           avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
    FROM usable_facts
    WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
)
SELECT id, indicador, periodo, valor, nombre_api, variacion_pct, media_movil_3m, fecha_carga
FROM stored_facts LEFT JOIN derived USING (id)
