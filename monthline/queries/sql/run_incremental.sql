WITH history AS (FROM stored_facts),
requested AS (
    SELECT latest_entries.*
    FROM latest_entries JOIN series_catalog USING (indicador) LEFT JOIN marks USING (indicador)
    WHERE fecha > coalesce(mark, DATE '2019-12-01') AND fecha <= DATE '2025-12-01'
),
{table_after_load}
