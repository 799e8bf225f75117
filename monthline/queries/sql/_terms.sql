-- Terms that the statements share.
WITH RECURSIVE
month_names AS (
    SELECT unnest(['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun',
                   'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']) AS name,
           unnest(range(1, 13)) AS mes
),
-- Every valid label.
months AS (
    SELECT name || '.' || y AS periodo, make_date(y, mes, 1) AS fecha
    FROM month_names, range(1000, 10000) AS years(y)
),
dated_facts AS (SELECT * FROM stored_facts JOIN months USING (periodo)),
usable_facts AS (SELECT * FROM dated_facts WHERE isfinite(valor)),
marks AS (SELECT indicador, max(fecha) AS mark FROM dated_facts GROUP BY ALL),
leads AS (
    SELECT economia, concepto, min(indicador) AS indicador
    FROM series_catalog
    WHERE economia IS NOT NULL AND concepto IS NOT NULL
    GROUP BY ALL
),
lead_facts AS (SELECT * FROM dated_facts JOIN leads USING (indicador)),
staged AS (
    SELECT * REPLACE (CASE WHEN isfinite(valor) THEN valor END AS valor),
           indicador IS NULL OR periodo IS NULL OR length(indicador) > 100
               OR length(periodo) > 20 OR coalesce(length(nombre_api), 0) > 300 AS is_unfit
    FROM staged_rows
),
usable_staged AS (
    SELECT * FROM staged JOIN months USING (periodo)
    WHERE indicador IS NOT NULL AND valor IS NOT NULL
),
first_rows AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY run_id, indicador, periodo ORDER BY pos) = 1
),
flagged_rows AS (
    SELECT first_rows.*,
           coalesce(valor < limite_inferior OR valor > limite_superior, false) AS is_outlier
    FROM first_rows LEFT JOIN range_rules USING (indicador)
),
runs_over_null_limit AS (
    SELECT run_id FROM staged GROUP BY run_id
    HAVING 10 * (count(*) - least(count(indicador), count(periodo), count(valor))) > count(*)
),
parsed_responses AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document FROM api_responses
),
responses AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(document, '$.periods') IS DISTINCT FROM 'ARRAY' THEN 'no_periods'
                ELSE 'ok' END AS outcome,
           document ->> '$.config.series[0].name' AS nombre_api,
           response_id = max(response_id) OVER (PARTITION BY indicador) AS is_latest
    FROM parsed_responses
),
raw_entries AS (
    SELECT response_id, indicador, fetched_at, nombre_api, is_latest,
           unnest(json_extract(document, '$.periods[*]')) AS entry,
           unnest(range(json_array_length(document, '$.periods')::BIGINT))::INT AS entry_pos
    FROM responses WHERE outcome = 'ok'
),
entry_texts AS (
    SELECT * EXCLUDE (entry), entry ->> '$.name' AS periodo, entry ->> '$.values[0]' AS valor_texto,
           trim(replace(valor_texto, ',', '.'), ' ' || chr(9) || chr(10) || chr(13)) AS bare
    FROM raw_entries
),
entries AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS valor
    FROM entry_texts LEFT JOIN months USING (periodo)
),
-- The usable entries of each series' latest response, each label's first only.
latest_entries AS (
    SELECT * FROM entries
    WHERE is_latest AND valor IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicador, periodo ORDER BY entry_pos) = 1
),
distinct_readings AS (
    SELECT DISTINCT * FROM dated_readings
    WHERE indicador IS NOT NULL AND observed_at IS NOT NULL AND isfinite(valor)
),
corrected_readings AS (
    SELECT * FROM distinct_readings
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY indicador, observed_at)
)
