SELECT pos, run_id, indicador, periodo, valor, nombre_api, fecha_carga,
       count(*) OVER copies AS n_copies
FROM staged
WINDOW copies AS (PARTITION BY run_id, indicador, periodo)
QUALIFY pos = min(pos) OVER copies
