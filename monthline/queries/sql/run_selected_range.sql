WITH history AS (FROM stored_facts),
requested AS (
    SELECT latest_entries.* FROM latest_entries JOIN series_catalog USING (indicador)
    WHERE year(fecha) BETWEEN 2023 AND 2024 AND concepto = 'tipo_cambio'
),
{table_after_load}
