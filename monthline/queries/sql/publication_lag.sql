WITH firsts AS (
    SELECT indicador, fecha, run_id, fecha_carga::DATE AS seen_on
    FROM usable_staged
    QUALIFY row_number() OVER (PARTITION BY indicador, fecha ORDER BY run_id, fecha_carga) = 1
),
ends AS (
    SELECT run_id, strptime(fin, '%Y-%m')::DATE AS last_month
    FROM load_runs
    WHERE regexp_full_match(fin, '[1-9][0-9]{3}-(0?[1-9]|1[0-2])')
),
polls AS (
    SELECT indicador, run_id, max(fecha) AS reached, coalesce(last_month, DATE '2025-12-01') AS asked
    FROM usable_staged LEFT JOIN ends USING (run_id)
    GROUP BY ALL
),
arrivals AS (
    SELECT indicador,
           CASE WHEN (mark IS NULL OR fecha > mark) AND (
               SELECT max(reached) < fecha AND fecha <= max(asked) FROM polls
               WHERE polls.indicador = firsts.indicador AND polls.run_id < firsts.run_id
           ) THEN (seen_on - last_day(fecha))::INT END AS lag_days
    FROM firsts LEFT JOIN marks USING (indicador)
)
SELECT indicador, count(lag_days) AS n_months,
       min(lag_days) AS min_lag_days, avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days
FROM arrivals
GROUP BY indicador
