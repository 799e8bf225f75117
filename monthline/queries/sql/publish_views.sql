SELECT 'vw_calendario' AS view_name, count(DISTINCT periodo) AS n_rows FROM stored_facts
UNION ALL
SELECT 'vw_indicadores_long', count(*) FROM stored_facts
UNION ALL
SELECT 'vw_indicadores_pivot', count(DISTINCT (economia, periodo))
FROM stored_facts JOIN series_catalog USING (indicador) WHERE economia IS NOT NULL
UNION ALL
SELECT 'vw_tipo_cambio_anual', count(DISTINCT (indicador, year(fecha)))
FROM dated_facts JOIN series_catalog USING (indicador) WHERE concepto = 'tipo_cambio'
UNION ALL
SELECT 'vw_inflacion_vs_tasa', count(DISTINCT (economia, periodo))
FROM lead_facts WHERE concepto IN ('inflacion', 'tasa_referencia')
UNION ALL
SELECT 'vw_reservas_tendencia', count(*)
FROM dated_facts JOIN series_catalog USING (indicador) WHERE concepto = 'reservas'
UNION ALL
SELECT 'vw_outliers', count(*)
FROM stored_facts JOIN range_rules USING (indicador)
WHERE valor < limite_inferior OR valor > limite_superior
UNION ALL
SELECT 'vw_ultima_carga', count(DISTINCT (indicador, nombre_api)) FROM stored_facts
