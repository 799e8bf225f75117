WITH compared AS (
    SELECT *,
           lag(periodo) OVER (PARTITION BY indicador ORDER BY fecha) IS DISTINCT FROM
               lag(periodo) OVER (PARTITION BY indicador ORDER BY periodo) AS wrong_previous,
           min(periodo) OVER one_year != arg_min(periodo, fecha) OVER one_year
               OR max(periodo) OVER one_year != arg_max(periodo, fecha) OVER one_year AS wrong_year
    FROM dated_facts
    WINDOW one_year AS (PARTITION BY indicador, year(fecha))
)
SELECT indicador, count(*) AS n_rows,
       arg_max(periodo, fecha) AS mark_calendar, max(periodo) AS mark_text,
       date_diff('month', arg_max(fecha, periodo), max(fecha))::INT AS months_refetched,
       count(*) FILTER (wrong_previous) AS n_wrong_previous,
       count(DISTINCT year(fecha)) FILTER (wrong_year) AS n_wrong_years
FROM compared
GROUP BY indicador
