SELECT indicador, year(fecha)::INT AS anio, count(*) AS meses_con_datos,
       avg(valor) AS promedio, min(valor) AS minimo, max(valor) AS maximo,
       stddev_samp(valor) AS desviacion,
       arg_max_null(valor, fecha) AS cierre_anual,
       arg_min_null(valor, fecha) AS apertura_anual
FROM dated_facts
GROUP BY ALL
