WITH counts AS (
    SELECT run_id, started_at, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_s,
           CASE WHEN run_id IN (FROM runs_over_null_limit) THEN 'validation'
                WHEN bool_or(is_unfit) THEN 'load' END AS failed_phase,
           (SELECT count(*) FROM staged WHERE staged.run_id = load_runs.run_id) AS n_staged,
           count(pos) AS n_rows,
           count(DISTINCT indicador) AS n_series,
           count(*) FILTER (is_outlier) AS n_outliers
    FROM load_runs LEFT JOIN flagged_rows USING (run_id)
    GROUP BY run_id, started_at, ended_at
)
SELECT run_id, started_at, duration_s, if(failed_phase IS NULL, 'SUCCESS', 'FAILED') AS estado,
       failed_phase, n_staged, n_rows, n_series, n_outliers,
       if(failed_phase IS NULL, n_rows, 0) AS n_loaded
FROM counts
