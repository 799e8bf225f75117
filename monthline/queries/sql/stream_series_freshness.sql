WITH totals AS (
    SELECT indicador, count(*) AS n_rows, max(fecha_carga) AS ultima_carga
    FROM staged_rows
    WHERE indicador IS NOT NULL
    GROUP BY indicador
),
newest AS (
    SELECT * FROM usable_staged
    QUALIFY row_number() OVER (PARTITION BY indicador ORDER BY fecha DESC, pos DESC) = 1
)
SELECT indicador, n_rows, ultima_carga, periodo AS ultimo_periodo, valor AS ultimo_valor,
       coalesce(strftime(fecha + INTERVAL 1 MONTH, '%Y-%-m'), '2020-1') AS next_start
FROM totals LEFT JOIN newest USING (indicador)
