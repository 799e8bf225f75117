SELECT response_id, entry_pos, indicador, periodo, valor, nombre_api, fetched_at AS fecha_carga,
       (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
       avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
FROM entries
WHERE valor IS NOT NULL AND fecha IS NOT NULL
WINDOW series AS (PARTITION BY response_id ORDER BY fecha, entry_pos)
UNION ALL
SELECT response_id, entry_pos, indicador, periodo, valor, nombre_api, fetched_at, NULL, NULL
FROM entries
WHERE valor IS NOT NULL AND fecha IS NULL
