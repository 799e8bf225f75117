SELECT run_id, indicador, row_number() OVER (series ORDER BY pos) AS item_no, periodo, valor,
       count(*) OVER series AS n_outliers
FROM flagged_rows
WHERE is_outlier
WINDOW series AS (PARTITION BY run_id, indicador)
