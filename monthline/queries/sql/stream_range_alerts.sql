SELECT DISTINCT reading_id, indicador, observed_at, valor, limite_inferior, limite_superior,
       if(valor < limite_inferior, 'low', 'high') AS side
FROM dated_readings JOIN range_rules USING (indicador)
WHERE isfinite(valor) AND (valor < limite_inferior OR valor > limite_superior)
