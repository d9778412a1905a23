-- Each department's three municipalities with most cases per month, and their place the month before.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento,
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), counted AS (
    SELECT date_trunc('month', fecha) AS period, departamento, ciudad_municipio, count(*) AS n
    FROM dated
    WHERE departamento IS NOT NULL AND ciudad_municipio IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY period, departamento ORDER BY n DESC, ciudad_municipio))::INT AS place,
           n / sum(n) OVER (PARTITION BY period, departamento) AS share
    FROM counted
)
SELECT strftime(r.period, '%Y-%m') AS anio_mes, r.departamento, r.place, r.ciudad_municipio, r.n AS casos_totales,
       r.share, earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier ON earlier.departamento = r.departamento AND earlier.ciudad_municipio = r.ciudad_municipio
                        AND earlier.period + INTERVAL 1 MONTH = r.period
WHERE r.place <= 3
