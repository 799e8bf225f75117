WITH spans AS (
    SELECT indicador,
           unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM usable_facts
    GROUP BY indicador
),
calendar AS (FROM spans JOIN months USING (fecha))
SELECT c.indicador, c.fecha, c.periodo, a.fecha = c.fecha AS observed, a.valor AS valor_carried,
       if(observed, a.valor, a.valor + (b.valor - a.valor) * date_diff('month', a.fecha, c.fecha)
                                       / date_diff('month', a.fecha, b.fecha)) AS valor_linear
FROM calendar AS c
ASOF JOIN usable_facts AS a ON a.indicador = c.indicador AND a.fecha <= c.fecha
ASOF JOIN usable_facts AS b ON b.indicador = c.indicador AND b.fecha >= c.fecha
