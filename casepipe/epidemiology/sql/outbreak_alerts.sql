-- Days with at least 3 cases, above the mean plus 3 standard deviations of the days 9 to 3 before.
-- The comparison is squared and cleared of fractions, so it is exact.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), daily AS (
    SELECT ciudad_municipio, fecha, count(*) AS n FROM dated WHERE ciudad_municipio IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n::HUGEINT * b.n), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON b.ciudad_municipio = d.ciudad_municipio AND b.fecha BETWEEN d.fecha - 9 AND d.fecha - 3
    GROUP BY ALL
)
SELECT ciudad_municipio, fecha, n AS casos_diarios, total / 7 AS baseline_mean,
       sqrt((7 * squares - total * total) / 42) AS baseline_sd
FROM compared
WHERE n >= 3 AND 7 * n > total AND 2 * (7 * n - total) * (7 * n - total) > 21 * (7 * squares - total * total)
