WITH text_marks AS (SELECT indicador, max(periodo) AS periodo FROM stored_facts GROUP BY ALL),
resumed AS (
    SELECT indicador, if(periodo IS NULL, DATE '2019-12-01', fecha) AS mark
    FROM series_catalog LEFT JOIN text_marks USING (indicador) LEFT JOIN months USING (periodo)
),
requested AS (
    SELECT indicador, periodo, valor, nombre_api,
           (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
           avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
    FROM entries JOIN resumed USING (indicador)
    WHERE is_latest AND valor IS NOT NULL AND fecha > mark AND fecha <= DATE '2025-12-01'
    WINDOW series AS (PARTITION BY indicador ORDER BY periodo, entry_pos)
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY entry_pos) = 1
),
batch AS (
    SELECT * FROM requested
    WHERE NOT EXISTS (FROM requested WHERE length(indicador) > 100 OR length(nombre_api) > 300)
)
SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM stored_facts)
                      + count(*) FILTER (f.id IS NULL) OVER (ORDER BY indicador, periodo)) AS id,
       indicador, periodo,
       coalesce(batch.valor, f.valor) AS valor,
       if(f.id IS NULL, batch.nombre_api, f.nombre_api) AS nombre_api,
       variacion_pct, media_movil_3m,
       if(batch.valor IS NULL, f.fecha_carga, TIMESTAMP '2026-03-16 06:00:00') AS fecha_carga
FROM stored_facts AS f FULL JOIN batch USING (indicador, periodo)
