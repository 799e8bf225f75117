SELECT indicador, series_catalog.codigo,
       coalesce(latest.outcome, 'no_response') AS outcome,
       if(latest.outcome = 'ok', json_array_length(document, '$.periods')::BIGINT, NULL)
           AS n_periods,
       if(latest.outcome = 'ok', nombre_api, NULL) AS nombre_api
FROM series_catalog LEFT JOIN (FROM responses WHERE is_latest) AS latest USING (indicador)
