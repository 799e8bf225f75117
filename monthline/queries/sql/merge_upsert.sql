WITH batch AS (
    SELECT * FROM staged WHERE NOT is_unfit
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY run_id DESC, pos) = 1
)
SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM stored_facts)
                      + count(*) FILTER (f.id IS NULL) OVER (ORDER BY indicador, periodo)) AS id,
       indicador, periodo,
       if(pos IS NULL, f.valor, batch.valor) AS valor,
       if(f.id IS NULL, batch.nombre_api, f.nombre_api) AS nombre_api,
       if(pos IS NULL, f.fecha_carga, TIMESTAMP '2026-03-16 06:00:00') AS fecha_carga,
       CASE WHEN pos IS NULL THEN 'keep' WHEN f.id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM stored_facts AS f FULL JOIN batch USING (indicador, periodo)
