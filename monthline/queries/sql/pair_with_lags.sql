WITH lagged AS (
    SELECT *, lag(valor, 1) OVER series AS lag_1, lag(valor, 3) OVER series AS lag_3
    FROM lead_facts
    WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
)
SELECT economia, periodo, fecha, i.valor AS inflacion_ipc, r.valor AS tasa_referencia,
       i.lag_1 AS inflacion_lag_1m, i.lag_3 AS inflacion_lag_3m,
       r.lag_1 AS tasa_lag_1m, r.lag_3 AS tasa_lag_3m
FROM (FROM lagged WHERE concepto = 'inflacion') AS i
FULL JOIN (FROM lagged WHERE concepto = 'tasa_referencia') AS r USING (economia, periodo, fecha)
