WITH monthly AS (
    SELECT indicador, date_trunc('month', observed_at)::DATE AS fecha, count(*) AS n_readings,
           avg(valor) AS valor_mean, arg_max(valor, observed_at) AS valor_cierre
    FROM corrected_readings
    GROUP BY ALL
)
SELECT indicador, periodo, n_readings, valor_mean, valor_cierre, valor AS valor_stored,
       least(abs(valor_mean - valor), abs(valor_cierre - valor)) * 100 <= abs(valor) * 2 AS agrees
FROM monthly JOIN usable_facts USING (indicador, fecha)
