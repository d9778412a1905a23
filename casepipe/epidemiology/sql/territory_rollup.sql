-- Counts for the country, each department and each municipality.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento,
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
)
SELECT CASE grouping(departamento, ciudad_municipio) WHEN 0 THEN 'municipality' WHEN 1 THEN 'department'
            ELSE 'country' END AS level,
       departamento, ciudad_municipio, count(*) AS casos_totales, count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS recuperados, count(DISTINCT id_de_caso) AS distinct_cases
FROM dated
GROUP BY ROLLUP (departamento, ciudad_municipio)
