-- The rows of each of the eight reports, and the cases that they account for.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), reports(report) AS (
    VALUES ('casos_por_departamento'), ('tendencia_temporal'), ('distribucion_edad_sexo'), ('top_municipios'),
           ('capacidad_hospitalaria'), ('evolucion_mensual'), ('analisis_recuperacion'), ('resumen_ejecutivo')
), report_rows(report, cases) AS (
    SELECT 'casos_por_departamento', count(*) FROM dated GROUP BY departamento_nom
    UNION ALL SELECT 'tendencia_temporal', count(*) FROM dated GROUP BY fecha
    UNION ALL SELECT 'distribucion_edad_sexo', count(*) FROM dated GROUP BY sexo
    UNION ALL (SELECT 'top_municipios', count(*) FROM dated GROUP BY ciudad_municipio_nom ORDER BY 2 DESC LIMIT 20)
    UNION ALL SELECT 'capacidad_hospitalaria', count(*) FROM dated GROUP BY ciudad_municipio_nom
    UNION ALL SELECT 'evolucion_mensual', count(*) FROM dated GROUP BY strftime(fecha, '%Y-%m'), departamento_nom
    UNION ALL SELECT 'analisis_recuperacion', count(fecha_recuperado - fecha_diagnostico) FROM dated
    UNION ALL SELECT 'resumen_ejecutivo', count(*) FROM dated
)
SELECT report, count(cases) AS row_count, coalesce(sum(cases), 0)::BIGINT AS cases
FROM reports LEFT JOIN report_rows USING (report)
GROUP BY report
