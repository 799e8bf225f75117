WITH newest AS (
    SELECT * FROM usable_staged
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY run_id DESC, pos) = 1
),
overlaid AS (
    SELECT indicador, periodo, fecha, coalesce(newest.valor, f.valor) AS valor,
           CASE WHEN f.valor IS NULL THEN 'new'
                WHEN newest.valor != f.valor THEN 'revised' END AS own
    FROM usable_facts AS f FULL JOIN newest USING (indicador, periodo, fecha)
)
SELECT indicador, periodo,
       CASE WHEN own IS NOT NULL THEN own
            WHEN coalesce(lag(own) OVER series, lag(own, 2) OVER series) IS NOT NULL THEN 'follows'
       END AS cause,
       valor,
       (valor / nullif(lag(valor) OVER series, 0) - 1) * 100 AS variacion_pct,
       avg(valor) OVER (series ROWS 2 PRECEDING) AS media_movil_3m
FROM overlaid
WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
QUALIFY cause IS NOT NULL
