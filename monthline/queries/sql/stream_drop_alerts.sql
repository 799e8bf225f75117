WITH current_values AS (
    SELECT * FROM (FROM usable_facts UNION ALL BY NAME FROM usable_staged)
    QUALIFY row_number() OVER (
        PARTITION BY indicador, periodo ORDER BY run_id DESC NULLS LAST, pos
    ) = 1
)
SELECT indicador, periodo, valor,
       lag(periodo) OVER series AS periodo_previous,
       lag(valor) OVER series AS valor_previous,
       (valor - valor_previous) / nullif(valor_previous, 0) * 100 AS variacion_pct_mom
FROM current_values
WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
QUALIFY variacion_pct_mom < -5
