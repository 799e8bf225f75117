WITH steps AS (
    SELECT *, lag(valor) OVER (PARTITION BY indicador ORDER BY fecha) AS previous,
           coalesce((valor - previous) / nullif(previous, 0) * 100 < -5, false) AS falls
    FROM usable_facts JOIN series_catalog USING (indicador)
    WHERE concepto = 'reservas'
),
streaks AS (
    SELECT *, count(*) FILTER (NOT falls) OVER (PARTITION BY indicador ORDER BY fecha) AS streak
    FROM steps
),
episodes AS (
    SELECT indicador, arg_min(periodo, fecha) AS periodo_inicio,
           arg_max(periodo, fecha) AS periodo_fin, count(*)::INT AS n_drops,
           arg_min(previous, fecha) AS valor_before, arg_max(valor, fecha) AS valor_end,
           max(fecha) AS ended
    FROM streaks
    WHERE falls
    GROUP BY indicador, streak
)
SELECT * EXCLUDE (ended),
       (valor_end - valor_before) / valor_before * 100 AS total_pct,
       (SELECT arg_min(periodo, fecha) FROM steps
        WHERE steps.indicador = episodes.indicador AND fecha > ended AND valor >= valor_before)
           AS periodo_recovered
FROM episodes
