SELECT id, indicador, periodo, fecha, valor, nombre_api, limite_inferior, limite_superior
FROM stored_facts JOIN range_rules USING (indicador) LEFT JOIN months USING (periodo)
WHERE valor < limite_inferior OR valor > limite_superior
