SELECT indicador, codigo IS NOT NULL AS in_catalog, periodo AS ultimo_periodo, fecha,
       if(periodo IS NULL, '2020-1', strftime(fecha + INTERVAL 1 MONTH, '%Y-%-m')) AS next_start
FROM (SELECT indicador, max(periodo) AS periodo FROM stored_facts GROUP BY indicador)
FULL JOIN series_catalog USING (indicador)
LEFT JOIN months USING (periodo)
