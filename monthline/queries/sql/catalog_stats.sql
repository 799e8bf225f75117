SELECT run_id, indicador, count(pos) AS registros, count(*) FILTER (is_outlier) AS outliers,
       min(valor) AS minimo, max(valor) AS maximo, avg(valor) AS promedio
FROM (SELECT run_id, indicador FROM (SELECT DISTINCT run_id FROM staged), series_catalog)
LEFT JOIN flagged_rows USING (run_id, indicador)
GROUP BY ALL
