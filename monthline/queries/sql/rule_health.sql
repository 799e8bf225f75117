WITH series AS (
    SELECT indicador,
           list(coalesce(valor NOT BETWEEN limite_inferior AND limite_superior, false)
                ORDER BY fecha DESC) AS outside
    FROM usable_facts LEFT JOIN range_rules USING (indicador)
    GROUP BY indicador
),
counts AS (
    SELECT *, coalesce(len(outside), 0) AS n_values,
           coalesce(len([x FOR x IN outside IF x]), 0) AS n_outliers,
           coalesce(list_position(outside, false) - 1, n_values) AS n_latest_outside
    FROM range_rules FULL JOIN series USING (indicador)
)
SELECT indicador,
       CASE WHEN limite_inferior IS NULL THEN 'no_rule'
            WHEN limite_inferior > limite_superior THEN 'swapped'
            WHEN n_values = 0 THEN 'unused'
            WHEN n_latest_outside >= 3 THEN 'outgrown'
            ELSE 'ok' END AS status,
       n_values, n_outliers, n_latest_outside
FROM counts
