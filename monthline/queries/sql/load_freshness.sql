SELECT indicador, nombre_api, count(*) AS total_registros,
       arg_min(periodo, fecha) AS periodo_min,
       arg_max(periodo, fecha) AS periodo_max,
       max(fecha_carga) AS ultima_carga,
       (DATE '2025-11-20' - ultima_carga::DATE)::INT AS dias_desde_ultima_carga,
       CASE WHEN dias_desde_ultima_carga <= 1 THEN 'Actualizado'
            WHEN dias_desde_ultima_carga <= 7 THEN 'Esta semana'
            WHEN dias_desde_ultima_carga <= 30 THEN 'Este mes'
            ELSE 'Desactualizado' END AS estado_actualizacion
FROM stored_facts LEFT JOIN months USING (periodo)
GROUP BY indicador, nombre_api
