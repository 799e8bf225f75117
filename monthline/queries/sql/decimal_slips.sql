WITH neighboured AS (
    SELECT *, lag(valor) OVER in_order AS earlier, lead(valor) OVER in_order AS later,
           list(valor) OVER (
               in_order ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW
           ) AS nearby
    FROM usable_facts
    WINDOW in_order AS (PARTITION BY indicador ORDER BY fecha)
)
SELECT id, indicador, periodo, valor,
       try(round(log10(2 * valor / (earlier + later)))::INT) AS places,
       valor / 10 ** places AS valor_suggested
FROM neighboured
WHERE places != 0
  AND len([x FOR x IN nearby IF sign(x) != sign(valor)]) < len(nearby) / 4
  AND abs(valor_suggested / earlier - 1) < 0.25 AND abs(valor_suggested / later - 1) < 0.25
