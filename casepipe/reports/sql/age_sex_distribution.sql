-- Cases and mean recorded age per sex.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
)
SELECT sexo, count(*) AS casos_totales, avg(edad) AS edad_promedio
FROM dated
GROUP BY sexo
