WITH moves AS (
    SELECT concepto, f.periodo, indicador, f.valor, (f.valor / p.valor - 1) * 100 AS variacion_pct
    FROM usable_facts AS f
    JOIN usable_facts AS p USING (indicador)
    JOIN series_catalog USING (indicador)
    WHERE p.fecha = f.fecha - INTERVAL 1 MONTH AND p.valor != 0 AND concepto IS NOT NULL
)
SELECT concepto, periodo, (row_number() OVER ranking)::INT AS place, indicador, valor, variacion_pct
FROM moves
WINDOW ranking AS (PARTITION BY concepto, periodo ORDER BY abs(variacion_pct) DESC, indicador)
QUALIFY place <= 10
