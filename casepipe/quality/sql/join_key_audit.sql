-- The keys of both dimension joins, with their rows on each side.
WITH sides(dimension, join_key, is_case) AS (
    SELECT 'population', departamento, true FROM case_reports
    UNION ALL SELECT 'population', codigo_departamento, false FROM population
    UNION ALL SELECT 'capacity', translate(upper(trim(ciudad_municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), true
              FROM case_reports
    UNION ALL SELECT 'capacity', translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), false FROM capacity
)
SELECT dimension, join_key, count(*) FILTER (is_case) AS case_rows, count(*) FILTER (NOT is_case) AS dimension_rows,
       CASE WHEN join_key IS NULL THEN 'null_key' WHEN dimension_rows > 1 THEN 'repeated'
            WHEN dimension_rows = 0 THEN 'missing' WHEN case_rows = 0 THEN 'unused' ELSE 'matched' END AS status
FROM sides
GROUP BY dimension, join_key
