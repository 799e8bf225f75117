-- New rows may get any unused id, so only stored ids are stated.
WITH batch AS (
    SELECT * FROM usable_staged WHERE NOT is_unfit
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY run_id DESC, pos) = 1
)
SELECT id, indicador, periodo,
       coalesce(batch.valor, f.valor) AS valor,
       if(id IS NULL, batch.nombre_api, f.nombre_api) AS nombre_api,
       if(pos IS NULL, f.fecha_carga, TIMESTAMP '2026-03-16 06:00:00') AS fecha_carga
FROM stored_facts AS f FULL JOIN batch USING (indicador, periodo)
