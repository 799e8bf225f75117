-- An overlong row stops the load that first meets it, and every load after that.
WITH wanted AS (
    SELECT latest_entries.*, year(fecha) // 2 AS load_no
    FROM latest_entries JOIN series_catalog USING (indicador)
    WHERE year(fecha) BETWEEN 2020 AND 2025
)
SELECT indicador, periodo, valor, nombre_api,
       (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
       avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
FROM wanted
WHERE load_no < ALL (
    SELECT load_no FROM wanted WHERE length(indicador) > 100 OR length(nombre_api) > 300
)
WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
