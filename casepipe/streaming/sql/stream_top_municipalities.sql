-- The 20 municipality names with most cases.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, ciudad_municipio_nom NULLS LAST))::INT AS place,
       ciudad_municipio_nom AS municipio_nom, count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos, max(fecha) AS last_date
FROM dated
GROUP BY ciudad_municipio_nom
QUALIFY place <= 20
