SELECT series_catalog.economia, periodo, fecha,
       try_cast(regexp_extract(periodo, '^[^.]*\.([1-9]\d\d\d)$', 1) AS INT) AS anio,
       max(valor) FILTER (leads.concepto = 'tipo_cambio') AS tipo_cambio,
       max(valor) FILTER (leads.concepto = 'inflacion') AS inflacion_ipc,
       max(valor) FILTER (leads.concepto = 'reservas') AS reservas_intl,
       max(valor) FILTER (leads.concepto = 'tasa_referencia') AS tasa_referencia
FROM stored_facts
JOIN series_catalog USING (indicador)
LEFT JOIN leads USING (indicador)
LEFT JOIN months USING (periodo)
WHERE series_catalog.economia IS NOT NULL
GROUP BY ALL
