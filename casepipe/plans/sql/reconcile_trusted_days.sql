-- Per day: how the stored download differs from the later one, and the rows of the repaired table.
WITH tagged AS (
    SELECT fecha_reporte_web, 'stored' AS kind FROM case_reports
    UNION ALL SELECT fecha_reporte_web, 'wanted' FROM case_reports_later
    UNION ALL SELECT fecha_reporte_web, 'missing' FROM (FROM case_reports_later EXCEPT ALL FROM case_reports)
    UNION ALL SELECT fecha_reporte_web, 'surplus' FROM (FROM case_reports EXCEPT ALL FROM case_reports_later)
)
SELECT year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       count(*) FILTER (kind = 'stored') AS stored_rows, count(*) FILTER (kind = 'wanted') AS wanted_rows,
       count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'surplus') AS surplus,
       wanted_rows AS repaired_rows
FROM tagged
GROUP BY anio, mes, dia
