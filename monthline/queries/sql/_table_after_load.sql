-- The fact table that results from loading the rows `requested` into the table `history`.
batch AS (
    SELECT * FROM requested
    WHERE NOT EXISTS (FROM requested WHERE length(indicador) > 100 OR length(nombre_api) > 300)
),
merged AS (
    SELECT coalesce(history.id,
                    (SELECT coalesce(max(id), 0) FROM history)
                    + count(*) FILTER (history.id IS NULL) OVER (ORDER BY indicador, batch.fecha))
               AS id,
           indicador, periodo,
           coalesce(batch.valor, history.valor) AS valor,
           if(history.id IS NULL, batch.nombre_api, history.nombre_api) AS nombre_api,
           batch.fecha IS NOT NULL AS loaded,
           if(loaded, TIMESTAMP '2026-03-16 06:00:00', history.fecha_carga) AS fecha_carga
    FROM history FULL JOIN batch USING (indicador, periodo)
),
derived AS (
    SELECT id,
           (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
           avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
    FROM merged JOIN months USING (periodo)
    WHERE valor IS NOT NULL
    WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
    QUALIFY loaded
)
SELECT id, indicador, periodo, valor, nombre_api, variacion_pct, media_movil_3m, fecha_carga
FROM merged LEFT JOIN derived USING (id)
