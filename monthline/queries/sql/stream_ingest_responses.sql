WITH supplied AS (
    SELECT * FROM entries JOIN series_catalog USING (indicador)
    WHERE valor IS NOT NULL AND fecha IS NOT NULL
      AND length(indicador) <= 100 AND coalesce(length(nombre_api), 0) <= 300
    QUALIFY row_number() OVER (PARTITION BY response_id, periodo ORDER BY entry_pos) = 1
),
latest AS (
    SELECT indicador, periodo, fecha,
           arg_max(valor, response_id) AS valor,
           arg_min_null(nombre_api, response_id) AS nombre_api,
           arg_max(fetched_at, response_id) AS fecha_carga,
           max(response_id) AS last_response_id
    FROM supplied
    GROUP BY ALL
)
SELECT indicador, periodo, valor, nombre_api,
       (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
       avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m,
       fecha_carga, last_response_id
FROM latest
WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
