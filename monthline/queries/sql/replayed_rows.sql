-- New rows may get any unused id, so only stored ids are stated.
WITH writes AS (
    SELECT indicador, periodo,
           arg_max_null(valor, run_id) AS valor,
           arg_min_null(nombre_api, run_id) AS nombre_api,
           arg_max(fecha_carga, run_id) AS fecha_carga,
           count(*) AS n_writes,
           max(run_id) AS last_run_id
    FROM first_rows ANTI JOIN runs_over_null_limit USING (run_id)
    WHERE run_id NOT IN (SELECT run_id FROM first_rows WHERE is_unfit)
    GROUP BY ALL
)
SELECT id, indicador, periodo,
       if(last_run_id IS NULL, f.valor, writes.valor) AS valor,
       if(id IS NULL, writes.nombre_api, f.nombre_api) AS nombre_api,
       coalesce(writes.fecha_carga, f.fecha_carga) AS fecha_carga,
       coalesce(n_writes, 0) AS n_writes,
       last_run_id
FROM stored_facts AS f FULL JOIN writes USING (indicador, periodo)
