SELECT id, indicador, periodo, fecha,
       try_cast(regexp_extract(periodo, '^[^.]*\.([1-9]\d\d\d)$', 1) AS INT) AS anio,
       valor, nombre_api, NULL::DOUBLE AS variacion_pct, NULL::DOUBLE AS media_movil_3m, fecha_carga
FROM stored_facts LEFT JOIN months USING (periodo)
