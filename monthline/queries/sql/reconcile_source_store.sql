SELECT indicador, periodo,
       CASE WHEN store.valor IS NULL THEN 'only_source' WHEN source.valor IS NULL THEN 'only_store'
            ELSE 'changed' END AS difference,
       source.valor AS valor_source, store.valor AS valor_store
FROM latest_entries AS source FULL JOIN usable_facts AS store USING (indicador, periodo, fecha)
WHERE source.valor IS DISTINCT FROM store.valor
  AND year(fecha) BETWEEN 2020 AND 2025
  AND indicador IN (SELECT indicador FROM series_catalog)
  AND indicador IN (SELECT indicador FROM responses WHERE is_latest AND outcome = 'ok')
