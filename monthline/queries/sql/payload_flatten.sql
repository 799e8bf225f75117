SELECT response_id, entry_pos, indicador, periodo, valor_texto, valor, nombre_api,
       CASE WHEN valor IS NOT NULL THEN 'ok'
            WHEN coalesce(bare, '') = '' THEN 'empty'
            WHEN bare = 'n.d.' AND NOT contains(valor_texto, ',') THEN 'not_available'
            ELSE 'junk' END AS status
FROM entries
