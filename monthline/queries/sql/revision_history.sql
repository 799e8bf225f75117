WITH lined_up AS (
    SELECT indicador, periodo, NULL::BIGINT AS run_id, valor FROM usable_facts
    UNION ALL
    SELECT indicador, periodo, run_id, arg_min(valor, pos) FROM usable_staged GROUP BY ALL
),
marked AS (
    SELECT *, valor IS DISTINCT FROM lag(valor) OVER turns AS opens
    FROM lined_up
    WINDOW turns AS (PARTITION BY indicador, periodo ORDER BY run_id NULLS FIRST)
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER turns)::INT AS version
    FROM marked
    WINDOW turns AS (PARTITION BY indicador, periodo ORDER BY run_id NULLS FIRST)
),
versions AS (
    SELECT indicador, periodo, version, min(valor) AS valor,
           min(run_id) FILTER (opens) AS from_run_id, count(*) AS n_seen
    FROM numbered
    GROUP BY ALL
)
SELECT indicador, periodo, version, valor, lag(valor) OVER turns AS valor_previous,
       from_run_id, lead(from_run_id) OVER turns AS to_run_id, n_seen
FROM versions
WINDOW turns AS (PARTITION BY indicador, periodo ORDER BY version)
