WITH trended AS (
    SELECT indicador, f.periodo, month(f.fecha) AS mes, f.valor,
           CASE WHEN count(*) = 13
                THEN sum(n.valor / if(abs(date_diff('month', f.fecha, n.fecha)) = 6, 24, 12))
           END AS trend
    FROM usable_facts AS f JOIN usable_facts AS n USING (indicador)
    WHERE abs(date_diff('month', f.fecha, n.fecha)) <= 6
    GROUP BY ALL
),
raw_factors AS (SELECT indicador, mes, avg(valor - trend) AS factor FROM trended GROUP BY ALL),
factors AS (
    SELECT indicador, mes, factor - avg(factor) OVER series AS seasonal
    FROM raw_factors
    WINDOW series AS (PARTITION BY indicador)
    QUALIFY count(factor) OVER series = 12
)
SELECT indicador, periodo, valor, trend, seasonal, valor - seasonal AS valor_adjusted
FROM trended LEFT JOIN factors USING (indicador, mes)
