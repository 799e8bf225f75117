SELECT run_id, indicador FROM (SELECT DISTINCT run_id FROM staged_rows), range_rules
EXCEPT
SELECT run_id, indicador FROM staged_rows
