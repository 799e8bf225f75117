WITH histories AS (
    SELECT indicador, list((periodo, valor + 0) ORDER BY fecha) AS history
    FROM usable_facts
    GROUP BY indicador
)
SELECT indicador, min(indicador) OVER same AS canonical, count(*) OVER same AS group_size,
       len(history) AS n_months
FROM histories
WINDOW same AS (PARTITION BY history)
QUALIFY group_size > 1
