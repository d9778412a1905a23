-- Each department's cases published in every window of 14 days.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), inhabitants AS (
    SELECT regexp_replace(trim(codigo_departamento, ' '), '^([0-9])$', '0\1') AS code, max(poblacion) AS poblacion
    FROM population
    WHERE code IS NOT NULL
    GROUP BY code
), windows AS (
    SELECT departamento, fecha_reporte_web::DATE + unnest(range(14))::INT AS last_day
    FROM coded
    WHERE departamento IS NOT NULL AND fecha_reporte_web IS NOT NULL
)
SELECT departamento, last_day, count(*) AS cases_14d,
       CASE WHEN poblacion > 0 THEN 100000 * cases_14d / poblacion END AS cases_per_100k
FROM windows LEFT JOIN inhabitants ON code = departamento
GROUP BY departamento, last_day, poblacion
