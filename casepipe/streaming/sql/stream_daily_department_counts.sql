-- Cases, deaths and recoveries per day and department name.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
)
SELECT fecha, departamento_nom, count(*) AS casos_totales, count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS recuperados
FROM dated
GROUP BY ALL
