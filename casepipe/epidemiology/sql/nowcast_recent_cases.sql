-- The diagnoses of the last 28 days, divided by the share of mature diagnoses published as quickly.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), published AS (
    SELECT departamento, fecha_diagnostico::DATE AS fecha, fecha_reporte_web::DATE - fecha AS delay,
           (SELECT max(fecha_reporte_web)::DATE FROM case_reports) - fecha AS days_ago
    FROM coded
    WHERE delay >= 0
), recent AS (
    SELECT departamento, fecha, days_ago, count(*) AS reported_cases FROM published WHERE days_ago <= 27 GROUP BY ALL
), measured AS (
    SELECT *, (SELECT avg((delay <= recent.days_ago)::INT) FROM published p WHERE p.days_ago >= 60) AS completeness
    FROM recent
)
SELECT * EXCLUDE days_ago, reported_cases / nullif(completeness, 0) AS expected_cases
FROM measured
