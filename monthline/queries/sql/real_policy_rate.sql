WITH yearly AS (
    SELECT economia, periodo, 100 * (product(1 + valor / 100) OVER twelve - 1) AS inflacion_12m
    FROM lead_facts
    WHERE concepto = 'inflacion'
    WINDOW twelve AS (PARTITION BY economia ORDER BY fecha RANGE INTERVAL 11 MONTHS PRECEDING)
    QUALIFY count(valor) OVER twelve = 12
)
SELECT economia, periodo, inflacion_12m, valor AS tasa_referencia,
       valor - inflacion_12m AS tasa_real
FROM yearly LEFT JOIN (FROM lead_facts WHERE concepto = 'tasa_referencia') USING (economia, periodo)
