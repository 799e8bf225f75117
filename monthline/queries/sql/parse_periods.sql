SELECT pos, periodo,
       try_cast(regexp_extract(periodo, '^[^.]*\.([1-9]\d\d\d)$', 1) AS INT) AS anio,
       month(fecha)::INT AS mes, fecha,
       CASE WHEN periodo IS NULL THEN 'null'
            WHEN len(string_split(periodo, '.')) != 2 THEN 'format'
            WHEN anio IS NULL THEN 'year'
            WHEN fecha IS NULL THEN 'month' END AS reason
FROM staged_rows LEFT JOIN months USING (periodo)
