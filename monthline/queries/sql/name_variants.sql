WITH spellings AS (
    SELECT indicador,
           trim(regexp_replace(translate(lower(indicador), 'áéíóúüñ', 'aeiouun'), '\pM', '', 'g'))
               AS folded
    FROM (SELECT indicador FROM staged_rows UNION SELECT indicador FROM series_catalog)
),
candidates AS (
    SELECT folded, min(indicador) AS catalog_name, count(*) AS n_candidates
    FROM series_catalog JOIN spellings USING (indicador)
    GROUP BY folded
)
SELECT indicador, catalog_name, n_candidates, count(*) AS n_rows, max(run_id) AS last_run_id
FROM staged_rows JOIN spellings USING (indicador) JOIN candidates USING (folded)
WHERE indicador NOT IN (SELECT indicador FROM series_catalog)
GROUP BY ALL
