SELECT indicador, periodo, fecha, valor,
       valor - lag(valor) OVER series AS variacion_absoluta,
       variacion_absoluta / nullif(lag(valor) OVER series, 0) * 100 AS variacion_pct_mom,
       avg(valor) OVER (series ROWS 11 PRECEDING) AS media_movil_12m,
       if(variacion_pct_mom < -5, 1, 0) AS caida_significativa
FROM dated_facts
WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
