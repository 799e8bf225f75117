SELECT indicador, periodo, fecha, count(*) AS n_readings, avg(r.valor) AS valor,
       arg_max(r.valor, observed_at) AS valor_cierre
FROM corrected_readings AS r JOIN months ON fecha = date_trunc('month', observed_at)
GROUP BY ALL
