WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY indicador ORDER BY fecha) AS n FROM usable_facts
),
smoothed AS (
    SELECT indicador, periodo, valor, n, valor AS level, 0::DOUBLE AS slope
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT indicador, r.periodo, r.valor, r.n,
           0.3 * r.valor + 0.7 * (level + slope) AS new_level,
           0.1 * (new_level - level) + 0.9 * slope
    FROM smoothed JOIN numbered AS r USING (indicador)
    WHERE r.n = smoothed.n + 1
)
SELECT indicador, periodo, valor, level, slope, level + slope AS next_expected FROM smoothed
