-- Cases and deaths per day of publication and department within the default period.
SELECT year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       departamento_nom, count(*) AS casos_totales, count(*) FILTER (estado = 'FALLECIDO') AS fallecidos
FROM case_reports
WHERE fecha_reporte_web::DATE BETWEEN '2020-12-15' AND '2021-01-14'
GROUP BY ALL
