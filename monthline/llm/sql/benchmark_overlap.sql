WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM placed
), windows AS (
    SELECT id AS item_id, len(next_words) AS width, array_to_string(next_words, ' ') AS phrase
    FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), phrases AS (
    SELECT row_no, place, width, array_to_string(next_words[:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
