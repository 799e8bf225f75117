WITH lagged AS (
    SELECT *, lag(valor, 1) OVER series AS lag_1, lag(valor, 3) OVER series AS lag_3
    FROM lead_facts
    WINDOW series AS (PARTITION BY indicador ORDER BY fecha)
),
pairs AS (
    SELECT economia,
           unnest(range(5)) AS n,
           unnest([i.valor, i.lag_1, i.lag_3, i.valor, i.valor]) AS x,
           unnest([r.valor, r.valor, r.valor, r.lag_1, r.lag_3]) AS y
    FROM lagged AS i JOIN lagged AS r USING (economia, fecha)
    WHERE i.concepto = 'inflacion' AND r.concepto = 'tasa_referencia'
),
wanted AS (
    SELECT economia,
           unnest(range(5)) AS n,
           unnest(['same_month', 'inflacion_lag_1m', 'inflacion_lag_3m',
                   'tasa_lag_1m', 'tasa_lag_3m']) AS pairing
    FROM leads AS i JOIN leads AS r USING (economia)
    WHERE i.concepto = 'inflacion' AND r.concepto = 'tasa_referencia'
)
SELECT economia, pairing, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted LEFT JOIN (FROM pairs WHERE x + y IS NOT NULL) USING (economia, n)
GROUP BY ALL
