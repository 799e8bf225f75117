WITH feeds AS (
    SELECT indicador, periodo, fecha, valor, 'stored' AS feed, id AS source_id FROM usable_facts
    UNION ALL
    SELECT indicador, periodo, fecha, valor, 'staged', pos FROM usable_staged
)
SELECT indicador,
       row_number() OVER (PARTITION BY indicador ORDER BY fecha, feed DESC, source_id) AS row_no,
       periodo, fecha, valor, feed, source_id
FROM feeds
