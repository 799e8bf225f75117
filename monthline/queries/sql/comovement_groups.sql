WITH RECURSIVE changes AS (
    SELECT indicador, economia, f.fecha, f.valor - p.valor AS change
    FROM usable_facts AS f
    JOIN usable_facts AS p USING (indicador)
    JOIN series_catalog USING (indicador)
    WHERE p.fecha = f.fecha - INTERVAL 1 MONTH
),
links AS (
    SELECT a.indicador, b.indicador AS other
    FROM changes AS a JOIN changes AS b USING (economia, fecha)
    WHERE a.indicador != b.indicador
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
       AND corr(a.change, b.change) >= 0.8
),
reached AS (
    SELECT indicador, economia, indicador AS member FROM series_catalog WHERE economia IS NOT NULL
    UNION
    SELECT reached.indicador, economia, other FROM reached JOIN links ON links.indicador = member
)
SELECT indicador, economia, min(member) AS group_leader, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.indicador = reached.indicador) AS n_links
FROM reached
GROUP BY indicador, economia
