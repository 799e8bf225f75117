SELECT f.indicador, f.periodo, f.valor, ago.valor AS valor_year_ago,
       (f.valor / nullif(ago.valor, 0) - 1) * 100 AS yoy_pct,
       (count(*) OVER so_far)::INT AS ytd_months,
       avg(f.valor) OVER so_far AS ytd_mean
FROM usable_facts AS f
LEFT JOIN usable_facts AS ago
    ON ago.indicador = f.indicador AND ago.fecha = f.fecha - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY f.indicador, year(f.fecha) ORDER BY f.fecha)
