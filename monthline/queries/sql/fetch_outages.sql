WITH numbered AS (
    SELECT indicador, response_id, fetched_at, outcome,
           count(*) FILTER (outcome = 'ok') OVER series AS streak,
           lead(fetched_at) OVER series AS next_fetch
    FROM responses
    WINDOW series AS (PARTITION BY indicador ORDER BY response_id)
)
SELECT min(response_id) AS first_response_id, indicador, max(response_id) AS last_response_id,
       count(*) AS n_failures, min(fetched_at) AS failing_since,
       arg_max_null(next_fetch, response_id) AS recovered_at
FROM numbered
WHERE outcome != 'ok'
GROUP BY indicador, streak
