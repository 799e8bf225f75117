SELECT indicador,
       indicador IN (SELECT indicador FROM series_catalog) AS in_catalog,
       periodo AS ultimo_periodo, fecha,
       coalesce(strftime(fecha + INTERVAL 1 MONTH, '%Y-%-m'), '2020-1') AS next_start
FROM (SELECT indicador FROM stored_facts UNION SELECT indicador FROM series_catalog)
LEFT JOIN marks USING (indicador)
LEFT JOIN months ON fecha = mark
