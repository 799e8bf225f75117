WITH reserves AS (
    FROM corrected_readings JOIN series_catalog USING (indicador) WHERE concepto = 'reservas'
),
rates AS (FROM corrected_readings JOIN leads USING (indicador) WHERE concepto = 'tipo_cambio')
SELECT r.reading_id, r.indicador, r.observed_at, r.valor AS reservas,
       rates.observed_at AS rate_observed_at, rates.valor AS tipo_cambio,
       r.valor * rates.valor AS reservas_local
FROM reserves AS r
ASOF LEFT JOIN rates ON rates.economia = r.economia AND rates.observed_at <= r.observed_at
