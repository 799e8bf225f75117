SELECT run_id, indicador, count(*) AS n_rows,
       min(valor) AS minimo, max(valor) AS maximo, avg(valor) AS promedio
FROM first_rows
GROUP BY ALL
