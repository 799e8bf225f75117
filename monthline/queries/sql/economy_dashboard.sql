WITH series AS (
    SELECT economia,
           count(*) FILTER (valor < limite_inferior OR valor > limite_superior) AS n_outliers,
           coalesce(DATE '2025-11-20' - max(fecha_carga)::DATE > 30, true) AS stale
    FROM series_catalog
    LEFT JOIN stored_facts USING (indicador)
    LEFT JOIN range_rules USING (indicador)
    WHERE economia IS NOT NULL
    GROUP BY economia, indicador
),
counts AS (
    SELECT economia, count(*) AS n_series, sum(n_outliers)::BIGINT AS n_outliers,
           count(*) FILTER (stale) AS n_stale
    FROM series
    GROUP BY economia
),
headline_rows AS (
    SELECT *, count(*) OVER (PARTITION BY economia, fecha) AS n_leads
    FROM lead_facts
    WHERE valor IS NOT NULL
      AND concepto IN ('tipo_cambio', 'inflacion', 'reservas', 'tasa_referencia')
),
headlines AS (
    SELECT economia,
           arg_max(valor, fecha) FILTER (concepto = 'tipo_cambio') AS tipo_cambio,
           arg_max(valor, fecha) FILTER (concepto = 'inflacion') AS inflacion_ipc,
           arg_max(valor, fecha) FILTER (concepto = 'reservas') AS reservas_intl,
           arg_max(valor, fecha) FILTER (concepto = 'tasa_referencia') AS tasa_referencia,
           arg_max(periodo, fecha) FILTER (n_leads = 4) AS common_periodo
    FROM headline_rows
    GROUP BY economia
)
SELECT * FROM headlines RIGHT JOIN counts USING (economia)
