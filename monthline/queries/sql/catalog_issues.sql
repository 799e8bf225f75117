SELECT indicador, 'uncatalogued' AS issue
FROM (SELECT indicador FROM stored_facts UNION SELECT indicador FROM api_responses)
ANTI JOIN series_catalog USING (indicador)
UNION ALL
SELECT indicador, 'shared_code' FROM series_catalog QUALIFY count(*) OVER (PARTITION BY codigo) > 1
UNION ALL
SELECT indicador, 'no_economy' FROM series_catalog WHERE economia IS NULL
UNION ALL
SELECT indicador, 'no_concept' FROM series_catalog WHERE concepto IS NULL
UNION ALL
SELECT indicador, 'not_the_lead' FROM series_catalog ANTI JOIN leads USING (indicador)
WHERE economia IS NOT NULL
  AND concepto IN ('tipo_cambio', 'inflacion', 'reservas', 'tasa_referencia')
UNION ALL
SELECT indicador, 'never_fetched' FROM series_catalog ANTI JOIN api_responses USING (indicador)
UNION ALL
SELECT indicador, 'never_stored' FROM series_catalog ANTI JOIN stored_facts USING (indicador)
