WITH examples AS (
    SELECT economia, now.valor AS y, rate.valor AS r, inflation.valor AS i
    FROM lead_facts AS now
    JOIN lead_facts AS rate USING (economia, concepto)
    JOIN lead_facts AS inflation USING (economia)
    WHERE now.concepto = 'tasa_referencia' AND inflation.concepto = 'inflacion'
      AND rate.fecha = now.fecha - INTERVAL 1 MONTH AND inflation.fecha = rate.fecha
      AND y + r + i IS NOT NULL
),
fits AS (
    SELECT economia,
           CASE WHEN min(r) < max(r) AND min(i) < max(i) AND abs(corr(r, i)) <= 0.999999
                THEN 1 - corr(r, i) ** 2 END AS unshared,
           (regr_slope(y, r) - regr_slope(y, i) * regr_slope(i, r)) / unshared AS coef_rate,
           (regr_slope(y, i) - regr_slope(y, r) * regr_slope(r, i)) / unshared AS coef_inflation,
           avg(y) - coef_rate * avg(r) - coef_inflation * avg(i) AS intercept
    FROM examples
    GROUP BY economia
)
SELECT economia, count(*) AS n_examples, intercept, coef_rate, coef_inflation,
       sqrt(avg((y - intercept - coef_rate * r - coef_inflation * i) ** 2)) AS rmse
FROM examples JOIN fits USING (economia)
GROUP BY ALL
HAVING count(*) >= 24
