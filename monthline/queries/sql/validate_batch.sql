SELECT pos, run_id, indicador, periodo, valor, nombre_api, fecha_carga, is_outlier
FROM flagged_rows ANTI JOIN runs_over_null_limit USING (run_id)
