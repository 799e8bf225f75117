WITH received AS (
    SELECT indicador, count(*) AS n_entries, count(valor) FILTER (fecha IS NOT NULL) AS n_usable
    FROM entries
    GROUP BY indicador
)
SELECT indicador, count(*) AS n_responses, count(*) FILTER (outcome = 'ok') AS n_good,
       coalesce(max(n_entries), 0) AS n_entries, coalesce(max(n_usable), 0) AS n_usable
FROM responses LEFT JOIN received USING (indicador)
GROUP BY indicador
