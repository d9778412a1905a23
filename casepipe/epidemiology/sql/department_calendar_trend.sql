-- Each department's cases on every calendar day, with a seven-day mean and a running total.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), daily AS (
    SELECT departamento, fecha, count(*) AS n FROM dated GROUP BY ALL
), calendar AS (
    SELECT departamento,
           unnest(generate_series(min(fecha), (SELECT max(fecha) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY departamento
)
SELECT c.departamento, day AS fecha, coalesce(sum(n) FILTER (d.fecha = day), 0)::BIGINT AS casos_diarios,
       coalesce(sum(n) FILTER (d.fecha > day - 7), 0) / 7 AS mean_7d, sum(n)::BIGINT AS cumulative_cases
FROM calendar c JOIN daily d ON d.departamento IS NOT DISTINCT FROM c.departamento AND d.fecha <= day
GROUP BY c.departamento, day
