SELECT DISTINCT periodo, fecha,
       try_cast(regexp_extract(periodo, '^[^.]*\.([1-9]\d\d\d)$', 1) AS INT) AS anio,
       month(fecha)::INT AS mes_numero,
       monthname(fecha) AS mes_nombre,
       strftime(fecha, '%Y%m')::INT AS anio_mes
FROM stored_facts LEFT JOIN months USING (periodo)
