-- A week's cases over the week's infection pressure, under the default serial interval.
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
), series AS (
    SELECT c.departamento, day AS fecha, coalesce(sum(n) FILTER (d.fecha = day), 0) AS cases,
           coalesce(sum(n * (5 - abs(day - d.fecha - 5))), 0) AS pressure
    FROM calendar c
    LEFT JOIN daily d ON d.departamento IS NOT DISTINCT FROM c.departamento AND d.fecha BETWEEN day - 9 AND day
    GROUP BY c.departamento, day
)
SELECT departamento, fecha, (sum(cases) OVER seven_days)::BIGINT AS cases_7d,
       sum(pressure) OVER seven_days / 25 AS pressure_7d, cases_7d / nullif(pressure_7d, 0) AS r_estimate
FROM series
WINDOW seven_days AS (PARTITION BY departamento ORDER BY fecha ROWS 6 PRECEDING)
QUALIFY cases_7d >= 12
