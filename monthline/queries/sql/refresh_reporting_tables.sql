WITH batch AS (
    SELECT indicador, periodo, valor FROM usable_staged
    WHERE NOT is_unfit
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY run_id DESC, pos) = 1
),
compared AS (
    SELECT indicador, periodo, id IS NOT NULL AS was_stored, stored_facts.valor AS old_valor,
           coalesce(batch.valor, stored_facts.valor) AS new_valor,
           old_valor IS DISTINCT FROM new_valor AS differs
    FROM stored_facts FULL JOIN batch USING (indicador, periodo)
),
headline AS (
    SELECT indicador FROM leads
    WHERE concepto IN ('tipo_cambio', 'inflacion', 'reservas', 'tasa_referencia')
),
reporting_rows AS (
    SELECT 'pivot_wide' AS table_name, economia AS subject, periodo AS period,
           bool_or(was_stored) AS existed, true AS remains,
           bool_or(differs AND indicador IN (FROM headline)) AS changed
    FROM compared JOIN series_catalog USING (indicador)
    WHERE economia IS NOT NULL
    GROUP BY economia, periodo
    UNION ALL
    SELECT 'annual_stats', indicador, year(fecha)::VARCHAR, bool_or(was_stored), true,
           bool_or(differs)
    FROM compared JOIN months USING (periodo)
    GROUP BY indicador, year(fecha)
    UNION ALL
    SELECT 'outlier_rows', indicador, periodo,
           coalesce(old_valor NOT BETWEEN limite_inferior AND limite_superior, false),
           coalesce(new_valor NOT BETWEEN limite_inferior AND limite_superior, false), differs
    FROM compared JOIN range_rules USING (indicador)
)
SELECT table_name, subject, period,
       CASE WHEN NOT existed THEN 'insert' WHEN NOT remains THEN 'delete' ELSE 'update' END AS change
FROM reporting_rows
WHERE existed != remains OR (existed AND changed)
