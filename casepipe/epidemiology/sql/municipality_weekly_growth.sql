-- Each municipality's weekly cases against the calendar week before.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), weekly AS (
    SELECT ciudad_municipio, date_trunc('week', fecha)::DATE AS week_start, count(*) AS cases FROM dated GROUP BY ALL
)
SELECT w.*, coalesce(earlier.cases, 0) AS previous_cases, w.cases / earlier.cases AS growth,
       CASE WHEN growth > 1 THEN 7 / log2(growth) END AS doubling_days
FROM weekly w
LEFT JOIN weekly earlier
       ON earlier.ciudad_municipio IS NOT DISTINCT FROM w.ciudad_municipio AND earlier.week_start = w.week_start - 7
