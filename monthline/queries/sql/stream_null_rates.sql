SELECT time_bucket(INTERVAL 15 MINUTES, fecha_carga) - to_minutes(15 * step) AS window_start,
       count(*) AS n_rows,
       count(*) - count(indicador) AS n_null_indicador,
       count(*) - count(periodo) AS n_null_periodo,
       count(*) - count(valor) AS n_null_valor,
       CASE WHEN 10 * greatest(n_null_indicador, n_null_periodo, n_null_valor) > n_rows
                THEN 'critical'
            WHEN n_null_indicador + n_null_periodo + n_null_valor > 0 THEN 'warning'
            ELSE 'ok' END AS severity
FROM staged, range(4) AS steps(step)
GROUP BY window_start
