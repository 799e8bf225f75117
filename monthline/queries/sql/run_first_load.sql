WITH history AS (FROM stored_facts WHERE false),
requested AS (
    SELECT latest_entries.* FROM latest_entries JOIN series_catalog USING (indicador)
    WHERE year(fecha) BETWEEN 2020 AND 2025
),
{table_after_load}
