WITH feeds AS (
    SELECT indicador, periodo, fecha, valor, fecha_carga, NULL::BIGINT AS pos FROM usable_facts
    UNION ALL
    SELECT indicador, periodo, fecha, valor, fecha_carga, pos FROM usable_staged
)
SELECT run_id, indicador, count(DISTINCT fecha) AS n_months, arg_max(periodo, fecha) AS periodo,
       first(valor ORDER BY fecha DESC, fecha_carga DESC NULLS LAST, pos DESC NULLS LAST) AS valor
FROM load_runs JOIN feeds ON coalesce(fecha_carga < started_at, true)
GROUP BY ALL
