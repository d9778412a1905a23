-- Cases, deaths and recoveries per month and department name.
SELECT strftime(coalesce(fecha_diagnostico, fecha_reporte_web)::DATE, '%Y-%m') AS anio_mes,
       departamento_nom,
       count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS recuperados
FROM case_reports
WHERE anio_mes IS NOT NULL
GROUP BY ALL
