WITH copies AS (
    SELECT *,
           first_value(valor) OVER (PARTITION BY run_id, indicador, periodo ORDER BY pos)
               AS kept_valor
    FROM staged
)
SELECT min(pos) AS kept_pos, run_id, indicador, periodo, kept_valor, count(*) - 1 AS n_dropped,
       count(*) FILTER (valor IS DISTINCT FROM kept_valor) AS n_conflicting
FROM copies
GROUP BY ALL
HAVING count(*) > 1
