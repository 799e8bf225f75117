WITH lined_up AS (
    SELECT indicador, periodo, NULL::BIGINT AS run_id, valor FROM usable_facts
    UNION ALL
    SELECT indicador, periodo, run_id, arg_min(valor, pos) FROM usable_staged GROUP BY ALL
),
sequences AS (
    SELECT indicador, list(valor ORDER BY run_id NULLS FIRST) AS seen
    FROM lined_up
    GROUP BY indicador, periodo
),
revised AS (
    SELECT indicador,
           len([n FOR n IN range(1, len(seen)) IF seen[n] != seen[n + 1]]) AS revisions,
           if(revisions > 0, (seen[-1] - seen[1]) / nullif(abs(seen[1]), 0) * 100, NULL) AS change
    FROM sequences
)
SELECT indicador, count(*) AS n_months, count(*) FILTER (revisions > 0) AS n_revised_months,
       sum(revisions)::BIGINT AS n_revisions,
       avg(change) AS mean_revision_pct, max(abs(change)) AS max_revision_pct
FROM revised
GROUP BY indicador
