-- Every day of every illness, counted per municipality.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), illnesses AS (
    SELECT *, coalesce(least(fecha_muerte::DATE, fecha_recuperado::DATE), fecha + 21) AS closed_on FROM dated
), ill_days AS (
    SELECT ciudad_municipio, fecha, unnest(generate_series(fecha, closed_on - 1, INTERVAL 1 DAY))::DATE AS day
    FROM illnesses
)
SELECT ciudad_municipio, day, count(*) AS active_cases, count(*) FILTER (day = fecha) AS new_cases
FROM ill_days
GROUP BY ALL
