-- Cases and deaths per 100,000 inhabitants for every department code in either table.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), counted AS (
    SELECT departamento AS code, count(*) AS cases, count(*) FILTER (estado = 'FALLECIDO') AS deaths
    FROM dated
    WHERE code IS NOT NULL
    GROUP BY code
), inhabitants AS (
    SELECT regexp_replace(trim(codigo_departamento, ' '), '^([0-9])$', '0\1') AS code, max(poblacion) AS poblacion
    FROM population
    WHERE code IS NOT NULL
    GROUP BY code
), rated AS (
    SELECT code AS departamento, poblacion, coalesce(cases, 0) AS casos_totales, coalesce(deaths, 0) AS fallecidos,
           CASE WHEN poblacion > 0 THEN casos_totales * 100000 / poblacion END AS cases_per_100k,
           CASE WHEN poblacion > 0 THEN fallecidos * 100000 / poblacion END AS deaths_per_100k
    FROM counted FULL JOIN inhabitants USING (code)
)
SELECT *, CASE WHEN poblacion > 0 THEN rank() OVER (ORDER BY cases_per_100k DESC NULLS LAST) END::INT AS incidence_rank
FROM rated
